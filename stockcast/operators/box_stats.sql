-- Quartiles, whiskers and outliers of item price, freight and payment value.
WITH v AS (
    SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM order_items
    UNION ALL SELECT 'freight_value', CAST(freight_value AS DOUBLE) FROM order_items
    UNION ALL SELECT 'payment_value', CAST(payment_value AS DOUBLE) FROM order_payments
),
q AS (
    SELECT column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM v WHERE v IS NOT NULL GROUP BY column_name
)
SELECT q.column_name, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END) AS lower_whisker,
       max(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.column_name = v.column_name AND v.v IS NOT NULL
GROUP BY q.column_name, q.n, q.q1, q.median, q.q3
