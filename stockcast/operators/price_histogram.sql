-- Thirty equal-width bins of item price and freight, empty bins included.
WITH v AS (
    SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM order_items WHERE price IS NOT NULL
    UNION ALL SELECT 'freight_value', CAST(freight_value AS DOUBLE) FROM order_items WHERE freight_value IS NOT NULL
),
b AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM v GROUP BY column_name),
binned AS (
    SELECT v.column_name,
           CASE WHEN b.hi = b.lo THEN 1
                ELSE least(CAST(floor((v.v - b.lo) / ((b.hi - b.lo) / 30)) AS BIGINT) + 1, 30) END AS bin
    FROM v JOIN b ON v.column_name = b.column_name
),
counts AS (SELECT column_name, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT column_name, lo, hi, unnest(range(1, 31)) AS bin FROM b)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30) AS lower,
       g.lo + g.bin * ((g.hi - g.lo) / 30) AS upper, coalesce(c.c, 0) AS count
FROM grid g LEFT JOIN counts c ON g.column_name = c.column_name AND g.bin = c.bin
