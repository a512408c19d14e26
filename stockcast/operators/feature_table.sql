-- uses: monthly_demand
-- Lag, rolling, calendar and category-code features of unfilled monthly demand.
WITH enc AS (
    SELECT product_category_name, CAST(row_number() OVER (ORDER BY product_category_name) - 1 AS INTEGER) AS category_enc
    FROM (SELECT DISTINCT product_category_name FROM monthly_demand)
),
f AS (
    SELECT d.year_month, d.product_category_name, d.demand,
           lag(d.demand, 1) OVER w AS lag_1, lag(d.demand, 2) OVER w AS lag_2,
           lag(d.demand, 3) OVER w AS lag_3, lag(d.demand, 6) OVER w AS lag_6,
           avg(d.demand) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
           avg(d.demand) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6,
           stddev_samp(d.demand) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_std_3,
           CAST(month(d.year_month) AS INTEGER) AS month_num, CAST(quarter(d.year_month) AS INTEGER) AS quarter,
           CAST(month(d.year_month) = 11 AS INTEGER) AS is_november,
           CAST((year(d.year_month) - 2017) * 12 + month(d.year_month) AS INTEGER) AS month_index,
           e.category_enc
    FROM monthly_demand d JOIN enc e ON d.product_category_name = e.product_category_name
    WINDOW w AS (PARTITION BY d.product_category_name ORDER BY d.year_month)
)
SELECT * FROM f
WHERE year_month >= DATE '2017-02-01' AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
  AND lag_6 IS NOT NULL AND rolling_mean_3 IS NOT NULL AND rolling_mean_6 IS NOT NULL AND rolling_std_3 IS NOT NULL
