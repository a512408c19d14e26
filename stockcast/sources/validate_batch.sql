-- Tables present in the monthly batch, with their shapes.
WITH e AS (
    SELECT * FROM (VALUES ('customers'), ('geolocation'), ('order_items'), ('order_payments'), ('order_reviews'),
                          ('orders'), ('products'), ('sellers'), ('category_translation')) t(table_name)
),
f AS (
    SELECT 'orders' AS table_name, count(*) AS row_count, 8 AS column_count FROM batch_orders
    UNION ALL SELECT 'order_items', count(*), 7 FROM batch_order_items
    UNION ALL SELECT 'customers', count(*), 5 FROM batch_customers
)
SELECT e.table_name, f.table_name IS NOT NULL AS found, e.table_name = 'orders' AS required,
       f.row_count, CAST(f.column_count AS INTEGER) AS column_count
FROM e LEFT JOIN f ON e.table_name = f.table_name
