-- uses: cleaned_orders, removed_orders, repair_product_category
-- Orphan checks on the cleaned tables and the delivered-orders check.
WITH c_items AS (SELECT * FROM order_items WHERE order_id NOT IN (SELECT order_id FROM removed_orders)),
c_payments AS (SELECT * FROM order_payments WHERE order_id NOT IN (SELECT order_id FROM removed_orders)),
c_reviews AS (SELECT * FROM order_reviews WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM removed_orders)),
c_products AS (SELECT * FROM repair_product_category),
c_translation AS (SELECT product_category_name FROM category_translation UNION ALL SELECT 'outros'),
o AS (
    SELECT 'orders.customer_id -> customers' AS "check", count(*) AS value FROM cleaned_orders c WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
    UNION ALL SELECT 'order_items.order_id -> orders' AS "check", count(*) AS value FROM c_items c WHERE NOT EXISTS (SELECT 1 FROM cleaned_orders p WHERE p.order_id = c.order_id)
    UNION ALL SELECT 'order_items.product_id -> products' AS "check", count(*) AS value FROM c_items c WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
    UNION ALL SELECT 'order_items.seller_id -> sellers' AS "check", count(*) AS value FROM c_items c WHERE NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)
    UNION ALL SELECT 'order_payments.order_id -> orders' AS "check", count(*) AS value FROM c_payments c WHERE NOT EXISTS (SELECT 1 FROM cleaned_orders p WHERE p.order_id = c.order_id)
    UNION ALL SELECT 'order_reviews.order_id -> orders' AS "check", count(*) AS value FROM c_reviews c WHERE NOT EXISTS (SELECT 1 FROM cleaned_orders p WHERE p.order_id = c.order_id)
    UNION ALL SELECT 'products.category -> category_translation' AS "check", count(*) AS value FROM c_products c WHERE c.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c_translation p WHERE p.product_category_name = c.product_category_name)
)
SELECT "check", value, value = 0 AS passed FROM o
UNION ALL
SELECT 'delivered_orders', count(*), count(*) > 0 FROM cleaned_orders WHERE order_status = 'delivered'
