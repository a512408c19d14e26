-- uses: evaluate_naive
-- MAE gain of each default rule over lag-1 and its share of the positive gains.
WITH b AS (
    SELECT *, max(CASE WHEN model = 'lag_1' THEN mae END) OVER (PARTITION BY dataset, category) AS base_mae
    FROM evaluate_naive
),
d AS (
    SELECT *, CASE WHEN base_mae IS NOT NULL AND base_mae <> 0 THEN base_mae - mae END AS delta_mae_vs_baseline
    FROM b
),
p AS (
    SELECT *, CASE WHEN base_mae IS NOT NULL AND base_mae <> 0 THEN 100 * delta_mae_vs_baseline / base_mae END
                  AS improvement_pct_vs_baseline,
              CASE WHEN delta_mae_vs_baseline > 0 THEN delta_mae_vs_baseline ELSE 0.0 END AS positive_improvement
    FROM d
)
SELECT dataset, model, category, mae, base_mae, delta_mae_vs_baseline, improvement_pct_vs_baseline,
       positive_improvement,
       CASE WHEN sum(positive_improvement) OVER (PARTITION BY dataset, category) > 0
            THEN 100 * positive_improvement / sum(positive_improvement) OVER (PARTITION BY dataset, category)
            ELSE 0.0 END AS proxy_importance_share_pct
FROM p
