-- uses: feature_table
-- Training-period months, mean demand, variability and lag-1 MAPE per category.
WITH t AS (SELECT * FROM feature_table WHERE year_month <= DATE '2017-12-01'),
g AS (
    SELECT product_category_name AS category, count(*) AS n_months, avg(demand) AS mean,
           stddev_pop(demand) AS std, count(lag_1) AS n_lag,
           avg(CASE WHEN lag_1 IS NOT NULL AND demand <> 0 THEN abs(lag_1 - demand) / demand END) AS ape
    FROM t GROUP BY product_category_name
)
SELECT category, n_months, round_even(mean, 1) AS mean_demand,
       round_even(CASE WHEN mean > 0 THEN 100 * std / mean ELSE 999 END, 1) AS cv_pct,
       round_even(CASE WHEN n_lag = 0 THEN 999 ELSE 100 * ape END, 1) AS mape_naive
FROM g
