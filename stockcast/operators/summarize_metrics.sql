-- uses: all_rule_metrics
-- Unweighted means over categories per split and rule.
SELECT dataset, model_family, model, count(*) AS categories, avg(mae) AS mae, avg(rmse) AS rmse, avg(mape) AS mape
FROM all_rule_metrics
GROUP BY dataset, model_family, model
