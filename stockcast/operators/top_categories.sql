-- The fifteen largest categories by item rows and by revenue.
WITH p AS (SELECT DISTINCT ON (product_id) product_id, product_category_name FROM products),
j AS (SELECT p.product_category_name, i.price FROM order_items i LEFT JOIN p ON i.product_id = p.product_id),
r AS (
    SELECT 'items' AS ranking, product_category_name, CAST(count(*) AS DOUBLE) AS value
    FROM j WHERE product_category_name IS NOT NULL GROUP BY product_category_name
    UNION ALL
    SELECT 'revenue', product_category_name, CAST(sum(price) AS DOUBLE) FROM j GROUP BY product_category_name
    HAVING sum(price) IS NOT NULL
)
SELECT ranking, rank, product_category_name, value FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY ranking ORDER BY value DESC, product_category_name ASC NULLS LAST)
                   AS INTEGER) AS rank FROM r
) WHERE rank <= 15
