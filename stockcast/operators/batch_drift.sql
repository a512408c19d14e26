-- uses: repair_product_category
-- Shares of feature values among stored rows and among the new rows of a batch.
WITH rows AS (
    SELECT 'order_status' AS feature, lower(trim(order_status)) AS value, 1 AS s, 0 AS b FROM (SELECT DISTINCT * FROM store_orders)
    UNION ALL SELECT 'order_status', lower(trim(order_status)), 0, 1 FROM (SELECT DISTINCT * FROM batch_orders)
              WHERE order_id NOT IN (SELECT order_id FROM store_orders)
    UNION ALL SELECT 'payment_type', lower(trim(payment_type)), 1, 0 FROM (SELECT DISTINCT * FROM order_payments)
    UNION ALL SELECT 'payment_type', lower(trim(payment_type)), 0, 1 FROM (SELECT DISTINCT * FROM batch_order_payments)
              WHERE (order_id, payment_sequential) NOT IN (SELECT (order_id, payment_sequential) FROM order_payments)
    UNION ALL SELECT 'customer_state', upper(trim(customer_state)), 1, 0 FROM (SELECT DISTINCT * FROM customers)
    UNION ALL SELECT 'customer_state', upper(trim(customer_state)), 0, 1 FROM (SELECT DISTINCT * FROM batch_customers)
              WHERE customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL SELECT unnest(['price_segment', 'product_category']),
                     unnest([CASE WHEN price > 0 AND price <= 100 THEN 'low_ticket' WHEN price > 100 AND price <= 500 THEN 'mid_ticket' WHEN price > 500 THEN 'high_ticket' END,
                             coalesce(p.product_category_name, 'new_product')]), s, b
              FROM (SELECT DISTINCT *, 1 AS s, 0 AS b FROM order_items
                    UNION ALL SELECT DISTINCT *, 0, 1 FROM batch_order_items
                    WHERE (order_id, order_item_id) NOT IN (SELECT (order_id, order_item_id) FROM order_items)) i
              LEFT JOIN repair_product_category p ON i.product_id = p.product_id
),
c AS (SELECT feature, value, sum(s) AS s, sum(b) AS b FROM rows GROUP BY 1, 2),
t AS (SELECT *, s / nullif(sum(s) OVER w, 0) AS ss, b / nullif(sum(b) OVER w, 0) AS bs FROM c WINDOW w AS (PARTITION BY feature))
SELECT feature, value, CAST(s AS BIGINT) AS stored_rows, CAST(b AS BIGINT) AS batch_rows, ss AS stored_share, bs AS batch_share,
       sum(abs(bs - ss)) OVER (PARTITION BY feature) / 2 AS drift
FROM t
