-- uses: monthly_base
-- Eight naive rules per (month, category), long format, with the split label.
WITH w AS (
    SELECT year_month, product_category_name, demand_next_month AS actual, CAST(demand AS DOUBLE) AS y,
           lag(CAST(demand AS DOUBLE), 1) OVER win AS y1,
           lag(CAST(demand AS DOUBLE), 2) OVER win AS y2,
           lag(CAST(demand AS DOUBLE), 11) OVER win AS y11,
           count(*) OVER (win ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS c2,
           count(*) OVER (win ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
           count(*) OVER (win ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS c6,
           avg(CAST(demand AS DOUBLE)) OVER (win ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS m2,
           avg(CAST(demand AS DOUBLE)) OVER (win ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m3,
           avg(CAST(demand AS DOUBLE)) OVER (win ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS m6
    FROM monthly_base
    WINDOW win AS (PARTITION BY product_category_name ORDER BY year_month)
),
r AS (
    SELECT year_month, product_category_name, actual, 'lag_1' AS model, y AS prediction FROM w
    UNION ALL SELECT year_month, product_category_name, actual, 'lag_2', y1 FROM w
    UNION ALL SELECT year_month, product_category_name, actual, 'lag_3', y2 FROM w
    UNION ALL SELECT year_month, product_category_name, actual, 'ma_2', CASE WHEN c2 = 2 THEN m2 END FROM w
    UNION ALL SELECT year_month, product_category_name, actual, 'ma_3', CASE WHEN c3 = 3 THEN m3 END FROM w
    UNION ALL SELECT year_month, product_category_name, actual, 'ma_6', CASE WHEN c6 = 6 THEN m6 END FROM w
    UNION ALL SELECT year_month, product_category_name, actual, 'wma_3', (y2 + 2 * y1 + 3 * y) / 6 FROM w
    UNION ALL SELECT year_month, product_category_name, actual, 'seasonal_12', y11 FROM w
)
SELECT year_month, product_category_name, model,
       CASE WHEN year_month <= DATE '2017-12-01' THEN 'train'
            WHEN year_month <= DATE '2018-05-01' THEN 'validation' ELSE 'backtest' END AS dataset,
       actual, prediction
FROM r
