-- Stored orders, each in the state of its latest approval, hand-over or delivery.
WITH x AS (
    SELECT o.*, 0 AS sent FROM store_orders o
    UNION ALL
    SELECT b.*, 1 FROM batch_orders b
    WHERE order_id IN (SELECT order_id FROM store_orders)
      AND NOT coalesce(lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL, false)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY greatest(order_approved_at, order_delivered_carrier_date, order_delivered_customer_date) DESC NULLS LAST,
        sent DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
        order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS place
    FROM x
)
SELECT r.* EXCLUDE (sent, place), (r.customer_id, r.order_status, r.order_purchase_timestamp, r.order_approved_at, r.order_delivered_carrier_date, r.order_delivered_customer_date,
       r.order_estimated_delivery_date) IS DISTINCT FROM (o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date) AS updated
FROM r JOIN store_orders o ON r.order_id = o.order_id WHERE place = 1
