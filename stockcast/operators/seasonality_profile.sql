-- Item rows per calendar month, all twelve months.
WITH c AS (
    SELECT month(o.order_purchase_timestamp) AS month, count(*) AS n
    FROM order_items i JOIN store_orders o ON i.order_id = o.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT CAST(m.month AS INTEGER) AS month, coalesce(c.n, 0) AS item_rows
FROM (SELECT unnest(range(1, 13)) AS month) m LEFT JOIN c ON m.month = c.month
