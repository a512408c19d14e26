-- uses: summarize_metrics
-- The twelve lowest-MAE rules per split.
SELECT dataset, rank, model_family, model, mae, rmse, mape FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY mae, model) AS INTEGER) AS rank
    FROM summarize_metrics WHERE mae IS NOT NULL AND mae <= 10000
) WHERE rank <= 12
