-- Summary statistics of item price and freight and of product and seller ids.
WITH nums AS (
    SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM order_items
    UNION ALL SELECT 'freight_value', CAST(freight_value AS DOUBLE) FROM order_items
),
txt AS (
    SELECT 'product_id' AS column_name, product_id AS t FROM order_items
    UNION ALL SELECT 'seller_id', seller_id FROM order_items
),
freq AS (SELECT column_name, t, count(*) AS freq FROM txt WHERE t IS NOT NULL GROUP BY ALL),
top AS (
    SELECT column_name, t AS top, freq AS top_freq FROM freq
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, t) = 1
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max,
       CAST(NULL AS BIGINT) AS distinct_count, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS top_freq
FROM nums WHERE v IS NOT NULL GROUP BY column_name
UNION ALL
SELECT f.column_name, sum(f.freq) AS count, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       count(*) AS distinct_count, any_value(p.top), any_value(p.top_freq)
FROM freq f JOIN top p ON f.column_name = p.column_name GROUP BY f.column_name
