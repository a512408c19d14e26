-- uses: cleaned_orders, removed_orders
-- Raw and cleaned rows per table.

    SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in, (SELECT count(*) FROM customers) AS rows_out
    UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM sellers)
    UNION ALL SELECT 'category_translation', (SELECT count(*) FROM category_translation),
        (SELECT count(*) FROM category_translation)
        + CASE WHEN EXISTS (SELECT 1 FROM category_translation WHERE product_category_name = 'outros') THEN 0 ELSE 1 END
    UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products)
    UNION ALL SELECT 'orders', (SELECT count(*) FROM store_orders), (SELECT count(*) FROM cleaned_orders)
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
        (SELECT count(*) FROM order_items WHERE order_id NOT IN (SELECT order_id FROM removed_orders))
    UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments),
        (SELECT count(*) FROM order_payments WHERE order_id NOT IN (SELECT order_id FROM removed_orders))
    UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews),
        (SELECT count(DISTINCT review_id) FROM order_reviews WHERE order_id IS NULL
            OR order_id NOT IN (SELECT order_id FROM removed_orders))
    UNION ALL SELECT 'geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation))
