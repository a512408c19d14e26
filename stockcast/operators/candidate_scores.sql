-- uses: naive_forecasts
-- Validity, stability penalty and objective of every rule on validation.
WITH g AS (
    SELECT product_category_name AS category, model,
           count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction) OR isinf(prediction)) AS bad,
           max(abs(prediction)) AS maxabs,
           avg(abs(prediction - actual)) AS mae,
           sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
           100 * avg(CASE WHEN actual <> 0 THEN abs((prediction - actual) / actual) END) AS mape,
           stddev_pop(prediction) AS stability_penalty
    FROM naive_forecasts WHERE dataset = 'validation'
    GROUP BY product_category_name, model
),
v AS (
    SELECT *, coalesce(bad = 0 AND coalesce(maxabs, 0) <= 1000000 AND isfinite(mae) AND isfinite(rmse)
                       AND mae <= 10000, false) AS valid_model
    FROM g
)
SELECT category, model, mae, rmse, mape, stability_penalty,
       CASE WHEN valid_model THEN mae + 0.10 * stability_penalty ELSE 10001.0 END AS objective_value, valid_model
FROM v
