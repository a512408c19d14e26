-- uses: repair_product_category
-- Demand per month and category before and after a batch.
WITH s AS (
    SELECT order_id, min(order_purchase_timestamp) AS t,
           bool_or(coalesce(lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL, false)) AS done
    FROM store_orders GROUP BY 1
),
b AS (
    SELECT order_id, min(order_purchase_timestamp) AS t,
           bool_or(coalesce(lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL, false)) AS done
    FROM batch_orders GROUP BY 1
),
sold AS (
    SELECT order_id, product_id FROM order_items WHERE order_id IN (SELECT order_id FROM s)
    UNION ALL
    SELECT order_id, product_id FROM batch_order_items WHERE order_id NOT IN (SELECT order_id FROM s)
),
o AS (
    SELECT coalesce(s.order_id, b.order_id) AS order_id, s.order_id IS NOT NULL AS known, coalesce(s.done, false) AS before,
           coalesce(b.done, false) AS sent, CASE WHEN s.order_id IS NOT NULL THEN s.t ELSE b.t END AS t
    FROM s FULL JOIN b ON s.order_id = b.order_id
),
x AS (
    SELECT DISTINCT o.*, p.product_category_name
    FROM o JOIN sold ON o.order_id = sold.order_id JOIN repair_product_category p ON sold.product_id = p.product_id
    WHERE o.t IS NOT NULL AND (o.before OR o.sent)
)
SELECT CAST(date_trunc('month', t) AS DATE) AS year_month, product_category_name,
       count(*) FILTER (before) AS demand_before, count(*) FILTER (known AND NOT before) AS late_deliveries,
       count(*) FILTER (NOT known) AS new_orders, count(*) AS demand_after
FROM x GROUP BY 1, 2
