-- Gaussian kernel density of item prices on 200 grid points.
WITH v AS (SELECT CAST(price AS DOUBLE) AS v FROM order_items WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM v),
g AS (
    SELECT p AS point, (s.lo - 3 * s.h) + p * ((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199 AS x, s.n, s.h
    FROM s, range(0, 200) t(p)
)
SELECT CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-pow((g.x - v.v) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.point, g.x, g.n, g.h
