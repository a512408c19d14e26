-- uses: inventory_impact
-- Per-category totals of the stocking errors.
SELECT product_category_name, avg(error_units) AS avg_error_units,
       coalesce(sum(CASE WHEN error_units > 0 THEN error_units END), 0) AS total_overstock_units,
       coalesce(sum(CASE WHEN error_units < 0 THEN -error_units END), 0) AS total_stockout_units,
       avg(impact_revenue) AS avg_impact_revenue, sum(impact_revenue) AS total_impact_revenue,
       count(*) AS observations
FROM inventory_impact
GROUP BY product_category_name
