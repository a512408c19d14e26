-- uses: monthly_base
-- Pearson correlation of every pair of panel measures.
SELECT 'total_orders' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_orders' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_orders' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_orders' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_orders' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_orders' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_orders' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_orders' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_orders' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(total_orders AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(total_orders AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(total_orders AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(total_orders AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(total_orders AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_revenue' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(total_revenue AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(total_revenue AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(total_revenue AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(total_revenue AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(total_revenue AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_price' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(avg_price AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(avg_price AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(avg_price AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(avg_price AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(avg_price AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_freight' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(total_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(total_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(total_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(total_freight AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(total_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_freight' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(avg_freight AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(avg_freight AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(avg_freight AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(avg_freight AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(avg_freight AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'total_payment' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(total_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(total_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(total_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(total_payment AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(total_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'avg_payment' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(avg_payment AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(avg_payment AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(avg_payment AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(avg_payment AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(avg_payment AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(demand AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(demand AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(demand AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(demand AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(demand AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(demand AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'total_orders' AS col_b, CASE WHEN regr_count(CAST(total_orders AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_orders AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(total_orders AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_orders AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(total_orders AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(total_orders AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'total_revenue' AS col_b, CASE WHEN regr_count(CAST(total_revenue AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_revenue AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(total_revenue AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_revenue AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(total_revenue AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(total_revenue AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'avg_price' AS col_b, CASE WHEN regr_count(CAST(avg_price AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_price AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(avg_price AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_price AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_price AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(avg_price AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'total_freight' AS col_b, CASE WHEN regr_count(CAST(total_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(total_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(total_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(total_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'avg_freight' AS col_b, CASE WHEN regr_count(CAST(avg_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(avg_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(avg_freight AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'total_payment' AS col_b, CASE WHEN regr_count(CAST(total_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(total_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(total_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(total_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(total_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(total_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'avg_payment' AS col_b, CASE WHEN regr_count(CAST(avg_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(avg_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(avg_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(avg_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(avg_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(avg_payment AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'demand' AS col_b, CASE WHEN regr_count(CAST(demand AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(demand AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(demand AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(demand AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
UNION ALL SELECT 'demand_next_month' AS col_a, 'demand_next_month' AS col_b, CASE WHEN regr_count(CAST(demand_next_month AS DOUBLE), CAST(demand_next_month AS DOUBLE)) >= 2 AND regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 AND regr_syy(CAST(demand_next_month AS DOUBLE), CAST(demand_next_month AS DOUBLE)) > 0 THEN regr_sxy(CAST(demand_next_month AS DOUBLE), CAST(demand_next_month AS DOUBLE)) / sqrt(regr_sxx(CAST(demand_next_month AS DOUBLE), CAST(demand_next_month AS DOUBLE)) * regr_syy(CAST(demand_next_month AS DOUBLE), CAST(demand_next_month AS DOUBLE))) END AS correlation FROM monthly_base
