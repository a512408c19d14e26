-- Rows before, added and after when the monthly batch's unseen keys are appended.
WITH bo AS (
    SELECT *, coalesce(lower(regexp_replace(order_status, '^[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'delivered' AND order_delivered_customer_date IS NULL, false) AS bad
    FROM batch_orders
),
removed AS (SELECT DISTINCT order_id FROM bo WHERE bad),
new_orders AS (
    SELECT count(DISTINCT order_id) AS n FROM bo
    WHERE NOT bad AND order_id NOT IN (SELECT order_id FROM store_orders)
),
new_items AS (
    SELECT count(*) AS n FROM (
        SELECT DISTINCT order_id, order_item_id FROM batch_order_items b
        WHERE order_id NOT IN (SELECT order_id FROM removed)
          AND NOT EXISTS (SELECT 1 FROM order_items s WHERE s.order_id = b.order_id AND s.order_item_id = b.order_item_id)
    )
),
new_customers AS (
    SELECT count(DISTINCT customer_id) AS n FROM batch_customers
    WHERE customer_id NOT IN (SELECT customer_id FROM customers)
)
SELECT 'orders' AS table_name, (SELECT count(*) FROM store_orders) AS rows_before, (SELECT n FROM new_orders) AS rows_added,
       (SELECT count(*) FROM store_orders) + (SELECT n FROM new_orders) AS rows_after
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT n FROM new_items),
       (SELECT count(*) FROM order_items) + (SELECT n FROM new_items)
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customers), (SELECT n FROM new_customers),
       (SELECT count(*) FROM customers) + (SELECT n FROM new_customers)
