-- uses: naive_forecasts
-- Per-category metrics of all eight rules.
SELECT dataset, 'naive' AS model_family, model, product_category_name AS category,
       avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       100 * avg(CASE WHEN actual <> 0 THEN abs((prediction - actual) / actual) END) AS mape
FROM naive_forecasts
WHERE prediction IS NOT NULL AND actual IS NOT NULL
GROUP BY dataset, model, product_category_name
