-- uses: monthly_base
-- Lag-1 stocking errors per panel row.
SELECT *, CAST(demand AS DOUBLE) AS prediction, demand - demand_next_month AS error_units,
       CASE WHEN demand - demand_next_month > 0 THEN 'overstock'
            WHEN demand - demand_next_month < 0 THEN 'stockout' ELSE 'exact' END AS impact_type,
       CASE WHEN total_orders <> 0 THEN (demand - demand_next_month) * total_revenue / total_orders END AS impact_revenue
FROM monthly_base
