-- Whole days from purchase to delivery and to estimated delivery.
SELECT order_id,
       CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0)
            AS BIGINT) AS delivery_days,
       CAST(floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0)
            AS BIGINT) AS estimated_delivery_days
FROM store_orders
