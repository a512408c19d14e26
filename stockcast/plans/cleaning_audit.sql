-- uses: cleaned_orders, removed_orders
-- Rows before and after each cleaning step.
WITH ord_norm AS (SELECT count(*) AS n FROM store_orders),
steps AS (
    SELECT 1 AS pos, 'category_translation' AS table_name, 'ensure_default_category' AS step,
           (SELECT count(*) FROM category_translation) AS rows_before,
           (SELECT count(*) FROM category_translation)
           + CASE WHEN EXISTS (SELECT 1 FROM category_translation WHERE product_category_name = 'outros') THEN 0 ELSE 1 END
           AS rows_after
    UNION ALL SELECT 2, 'products', 'repair_product_category', (SELECT count(*) FROM products), (SELECT count(*) FROM products)
    UNION ALL SELECT 3, 'products', 'impute_product_measures', (SELECT count(*) FROM products), (SELECT count(*) FROM products)
    UNION ALL SELECT 4, 'geolocation', 'dedupe_geolocation', (SELECT count(*) FROM geolocation),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation))
    UNION ALL SELECT 5, 'customers', 'standardize_addresses', (SELECT count(*) FROM customers), (SELECT count(*) FROM customers)
    UNION ALL SELECT 6, 'sellers', 'standardize_addresses', (SELECT count(*) FROM sellers), (SELECT count(*) FROM sellers)
    UNION ALL SELECT 7, 'orders', 'normalize_codes', (SELECT n FROM ord_norm), (SELECT n FROM ord_norm)
    UNION ALL SELECT 8, 'order_payments', 'normalize_codes', (SELECT count(*) FROM order_payments),
        (SELECT count(*) FROM order_payments)
    UNION ALL SELECT 9, 'orders', 'drop_invalid_orders', (SELECT n FROM ord_norm), (SELECT count(*) FROM cleaned_orders)
    UNION ALL SELECT 10, 'orders', 'backfill_approval', (SELECT count(*) FROM cleaned_orders), (SELECT count(*) FROM cleaned_orders)
    UNION ALL SELECT 11, 'order_items', 'cascade_delete', (SELECT count(*) FROM order_items),
        (SELECT count(*) FROM order_items WHERE order_id NOT IN (SELECT order_id FROM removed_orders))
    UNION ALL SELECT 12, 'order_payments', 'cascade_delete', (SELECT count(*) FROM order_payments),
        (SELECT count(*) FROM order_payments WHERE order_id NOT IN (SELECT order_id FROM removed_orders))
    UNION ALL SELECT 13, 'order_reviews', 'cascade_delete', (SELECT count(*) FROM order_reviews),
        (SELECT count(*) FROM order_reviews WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM removed_orders))
    UNION ALL SELECT 14, 'order_reviews', 'latest_review_per_id',
        (SELECT count(*) FROM order_reviews WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM removed_orders)),
        (SELECT count(DISTINCT review_id) FROM order_reviews WHERE order_id IS NULL
            OR order_id NOT IN (SELECT order_id FROM removed_orders))
)
SELECT table_name, step, rows_before, rows_after, rows_before - rows_after AS delta,
       CASE WHEN rows_before = 0 THEN 0.0 ELSE round_even(100.0 * (rows_before - rows_after) / rows_before, 3) END AS pct
FROM steps
