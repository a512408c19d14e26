-- NULL count, percentage and declared type of every raw column.
WITH c AS (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS null_count, count(*) AS n, 'string' AS data_type FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) - count(customer_unique_id) AS null_count, count(*) AS n, 'string' AS data_type FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) - count(customer_zip_code_prefix) AS null_count, count(*) AS n, 'string' AS data_type FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_city' AS column_name, count(*) - count(customer_city) AS null_count, count(*) AS n, 'string' AS data_type FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(*) - count(customer_state) AS null_count, count(*) AS n, 'string' AS data_type FROM customers
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) - count(geolocation_zip_code_prefix) AS null_count, count(*) AS n, 'string' AS data_type FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) - count(geolocation_lat) AS null_count, count(*) AS n, 'decimal(10,8)' AS data_type FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) - count(geolocation_lng) AS null_count, count(*) AS n, 'decimal(11,8)' AS data_type FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) - count(geolocation_city) AS null_count, count(*) AS n, 'string' AS data_type FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) - count(geolocation_state) AS null_count, count(*) AS n, 'string' AS data_type FROM geolocation
    UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS n, 'string' AS data_type FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) - count(order_item_id) AS null_count, count(*) AS n, 'int' AS data_type FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS null_count, count(*) AS n, 'string' AS data_type FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) - count(seller_id) AS null_count, count(*) AS n, 'string' AS data_type FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) - count(shipping_limit_date) AS null_count, count(*) AS n, 'timestamp_ntz' AS data_type FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) - count(price) AS null_count, count(*) AS n, 'decimal(10,2)' AS data_type FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) - count(freight_value) AS null_count, count(*) AS n, 'decimal(10,2)' AS data_type FROM order_items
    UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS n, 'string' AS data_type FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) - count(payment_sequential) AS null_count, count(*) AS n, 'int' AS data_type FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) - count(payment_type) AS null_count, count(*) AS n, 'string' AS data_type FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) - count(payment_installments) AS null_count, count(*) AS n, 'int' AS data_type FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) - count(payment_value) AS null_count, count(*) AS n, 'decimal(10,2)' AS data_type FROM order_payments
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) - count(review_id) AS null_count, count(*) AS n, 'string' AS data_type FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS n, 'string' AS data_type FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) - count(review_score) AS null_count, count(*) AS n, 'int' AS data_type FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) - count(review_comment_title) AS null_count, count(*) AS n, 'string' AS data_type FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) - count(review_comment_message) AS null_count, count(*) AS n, 'string' AS data_type FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) - count(review_creation_date) AS null_count, count(*) AS n, 'timestamp_ntz' AS data_type FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) - count(review_answer_timestamp) AS null_count, count(*) AS n, 'timestamp_ntz' AS data_type FROM order_reviews
    UNION ALL SELECT 'orders' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS n, 'string' AS data_type FROM store_orders
    UNION ALL SELECT 'orders' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS null_count, count(*) AS n, 'string' AS data_type FROM store_orders
    UNION ALL SELECT 'orders' AS table_name, 'order_status' AS column_name, count(*) - count(order_status) AS null_count, count(*) AS n, 'string' AS data_type FROM store_orders
    UNION ALL SELECT 'orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) - count(order_purchase_timestamp) AS null_count, count(*) AS n, 'timestamp_ntz' AS data_type FROM store_orders
    UNION ALL SELECT 'orders' AS table_name, 'order_approved_at' AS column_name, count(*) - count(order_approved_at) AS null_count, count(*) AS n, 'timestamp_ntz' AS data_type FROM store_orders
    UNION ALL SELECT 'orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) - count(order_delivered_carrier_date) AS null_count, count(*) AS n, 'timestamp_ntz' AS data_type FROM store_orders
    UNION ALL SELECT 'orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) - count(order_delivered_customer_date) AS null_count, count(*) AS n, 'timestamp_ntz' AS data_type FROM store_orders
    UNION ALL SELECT 'orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) - count(order_estimated_delivery_date) AS null_count, count(*) AS n, 'timestamp_ntz' AS data_type FROM store_orders
    UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS null_count, count(*) AS n, 'string' AS data_type FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) - count(product_category_name) AS null_count, count(*) AS n, 'string' AS data_type FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(*) - count(product_name_lenght) AS null_count, count(*) AS n, 'double' AS data_type FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(*) - count(product_description_lenght) AS null_count, count(*) AS n, 'double' AS data_type FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) - count(product_photos_qty) AS null_count, count(*) AS n, 'double' AS data_type FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) - count(product_weight_g) AS null_count, count(*) AS n, 'double' AS data_type FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) - count(product_length_cm) AS null_count, count(*) AS n, 'double' AS data_type FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) - count(product_height_cm) AS null_count, count(*) AS n, 'double' AS data_type FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) - count(product_width_cm) AS null_count, count(*) AS n, 'double' AS data_type FROM products
    UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) - count(seller_id) AS null_count, count(*) AS n, 'string' AS data_type FROM sellers
    UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) - count(seller_zip_code_prefix) AS null_count, count(*) AS n, 'string' AS data_type FROM sellers
    UNION ALL SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) - count(seller_city) AS null_count, count(*) AS n, 'string' AS data_type FROM sellers
    UNION ALL SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) - count(seller_state) AS null_count, count(*) AS n, 'string' AS data_type FROM sellers
    UNION ALL SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, count(*) - count(product_category_name) AS null_count, count(*) AS n, 'string' AS data_type FROM category_translation
    UNION ALL SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, count(*) - count(product_category_name_english) AS null_count, count(*) AS n, 'string' AS data_type FROM category_translation
)
SELECT table_name, column_name, null_count,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even(100.0 * null_count / n, 2) END AS null_pct, data_type
FROM c
