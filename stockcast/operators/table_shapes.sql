-- Rows and columns of each raw table, plus the total.
WITH s AS (
    SELECT 'customers' AS table_name, count(*) AS row_count, 5 AS column_count FROM customers
    UNION ALL SELECT 'geolocation' AS table_name, count(*) AS row_count, 5 AS column_count FROM geolocation
    UNION ALL SELECT 'order_items' AS table_name, count(*) AS row_count, 7 AS column_count FROM order_items
    UNION ALL SELECT 'order_payments' AS table_name, count(*) AS row_count, 5 AS column_count FROM order_payments
    UNION ALL SELECT 'order_reviews' AS table_name, count(*) AS row_count, 7 AS column_count FROM order_reviews
    UNION ALL SELECT 'orders' AS table_name, count(*) AS row_count, 8 AS column_count FROM store_orders
    UNION ALL SELECT 'products' AS table_name, count(*) AS row_count, 9 AS column_count FROM products
    UNION ALL SELECT 'sellers' AS table_name, count(*) AS row_count, 4 AS column_count FROM sellers
    UNION ALL SELECT 'category_translation' AS table_name, count(*) AS row_count, 2 AS column_count FROM category_translation
)
SELECT table_name, row_count, CAST(column_count AS INTEGER) AS column_count FROM s
UNION ALL SELECT 'total', sum(row_count), CAST(NULL AS INTEGER) FROM s
