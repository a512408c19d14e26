-- uses: naive_contribution
-- Rules ranked by mean share of improvement.
SELECT dataset, model, count(*) AS categories, avg(proxy_importance_share_pct) AS mean_share_pct,
       avg(delta_mae_vs_baseline) AS mean_delta_mae,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY avg(proxy_importance_share_pct) DESC NULLS LAST, model)
            AS INTEGER) AS rank
FROM naive_contribution
GROUP BY dataset, model
