-- Item rows and revenue per purchase month, all statuses.
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS year_month, count(*) AS item_rows,
       coalesce(CAST(sum(i.price) AS DOUBLE), 0) AS revenue
FROM order_items i JOIN store_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
