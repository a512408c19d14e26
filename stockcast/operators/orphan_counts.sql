-- Child rows with no parent, for the seven checked relations.
SELECT 'orders.customer_id -> customers' AS relation, count(*) AS orphans FROM store_orders c WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'order_items.order_id -> orders' AS relation, count(*) AS orphans FROM order_items c WHERE NOT EXISTS (SELECT 1 FROM store_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_items.product_id -> products' AS relation, count(*) AS orphans FROM order_items c WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'order_items.seller_id -> sellers' AS relation, count(*) AS orphans FROM order_items c WHERE NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)
UNION ALL SELECT 'order_payments.order_id -> orders' AS relation, count(*) AS orphans FROM order_payments c WHERE NOT EXISTS (SELECT 1 FROM store_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_reviews.order_id -> orders' AS relation, count(*) AS orphans FROM order_reviews c WHERE NOT EXISTS (SELECT 1 FROM store_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'products.category -> category_translation' AS relation, count(*) AS orphans FROM products c WHERE c.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)
