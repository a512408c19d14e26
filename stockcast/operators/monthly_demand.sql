-- Delivered orders per (month, category) for months with orders; no gap filling.
WITH d_orders AS (
    SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS year_month
    FROM store_orders
    WHERE lower(regexp_replace(order_status,
            '^[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
            '', 'g')) = 'delivered'
      AND order_delivered_customer_date IS NOT NULL
),
d_items AS (SELECT DISTINCT * FROM order_items),
pay1 AS (SELECT DISTINCT order_id, payment_value FROM order_payments WHERE payment_sequential = 1),
known AS (SELECT product_category_name FROM category_translation UNION SELECT 'outros'),
prod AS (
    SELECT p.product_id,
           CASE WHEN k.product_category_name IS NOT NULL THEN p.product_category_name ELSE 'outros' END AS cat
    FROM products p LEFT JOIN known k ON p.product_category_name = k.product_category_name
),
item_rows AS (
    SELECT o.year_month, coalesce(pr.cat, 'outros') AS cat, i.order_id,
           CAST(i.price AS DOUBLE) AS price, CAST(i.freight_value AS DOUBLE) AS freight,
           CAST(p.payment_value AS DOUBLE) AS payment
    FROM d_items i
    JOIN d_orders o ON i.order_id = o.order_id
    LEFT JOIN pay1 p ON i.order_id = p.order_id
    LEFT JOIN prod pr ON i.product_id = pr.product_id
    WHERE o.year_month IS NOT NULL
),
cells AS (
    SELECT year_month, cat, count(DISTINCT order_id) AS total_orders,
           coalesce(sum(price), 0) AS total_revenue, avg(price) AS avg_price,
           coalesce(sum(freight), 0) AS total_freight, avg(freight) AS avg_freight,
           coalesce(sum(payment), 0) AS total_payment, avg(payment) AS avg_payment
    FROM item_rows GROUP BY year_month, cat
)
SELECT year_month, cat AS product_category_name, total_orders AS demand FROM cells
