-- Exact duplicate rows and duplicate keys per raw table.
WITH d AS (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS exact_duplicates, CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)) AS BIGINT) AS key_duplicates
    UNION ALL SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS exact_duplicates, CAST(NULL AS BIGINT) AS key_duplicates
    UNION ALL SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS exact_duplicates, CAST((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) AS BIGINT) AS key_duplicates
    UNION ALL SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS exact_duplicates, CAST((SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)) AS BIGINT) AS key_duplicates
    UNION ALL SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS exact_duplicates, CAST((SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS BIGINT) AS key_duplicates
    UNION ALL SELECT 'orders' AS table_name, (SELECT count(*) FROM store_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_orders)) AS exact_duplicates, CAST((SELECT count(*) FROM store_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM store_orders)) AS BIGINT) AS key_duplicates
    UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS exact_duplicates, CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS BIGINT) AS key_duplicates
    UNION ALL SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS exact_duplicates, CAST((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS BIGINT) AS key_duplicates
    UNION ALL SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS exact_duplicates, CAST((SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)) AS BIGINT) AS key_duplicates
)
SELECT table_name, exact_duplicates, key_duplicates,
       exact_duplicates > 0 OR coalesce(key_duplicates > 0, false) AS needs_review
FROM d
