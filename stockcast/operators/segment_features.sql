-- Installment, freight, delivery, weight and price segments per item.
WITH i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT order_id, payment_installments FROM order_payments WHERE payment_sequential = 1),
o AS (
    SELECT order_id, floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                           / 86400000000.0) AS delivery_days
    FROM store_orders
),
j AS (
    SELECT i.order_id, i.order_item_id, p.payment_installments AS inst,
           CASE WHEN i.price <> 0 THEN CAST(((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) + CASE WHEN 2 * ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) - ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) * CAST(round(i.price * 100) AS HUGEINT)) > CAST(round(i.price * 100) AS HUGEINT) THEN 1 WHEN 2 * ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) - ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) * CAST(round(i.price * 100) AS HUGEINT)) = CAST(round(i.price * 100) AS HUGEINT) THEN ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) % 2 ELSE 0 END AS DOUBLE) / 10000 END AS fr,
           o.delivery_days AS dd, pr.product_weight_g AS w, CAST(i.price AS DOUBLE) AS price
    FROM i LEFT JOIN p ON i.order_id = p.order_id LEFT JOIN o ON i.order_id = o.order_id
    LEFT JOIN products pr ON i.product_id = pr.product_id
)
SELECT order_id, order_item_id,
       CASE WHEN inst > 0 AND inst <= 6 THEN 'low_installments' WHEN inst > 6 THEN 'high_installments' END
           AS installment_profile,
       CASE WHEN fr <= 0.10 THEN 'low_freight' WHEN fr > 0.10 AND fr <= 0.60 THEN 'normal_freight'
            WHEN fr > 0.60 THEN 'high_freight' END AS freight_profile,
       CASE WHEN dd <= 7 THEN 'fast_delivery' WHEN dd > 7 THEN 'slow_delivery' END AS delivery_speed,
       CASE WHEN w > 0 AND w <= 1000 THEN 'light_product' WHEN w > 1000 AND w <= 5000 THEN 'medium_product'
            WHEN w > 5000 THEN 'heavy_product' END AS weight_segment,
       CASE WHEN price > 0 AND price <= 100 THEN 'low_ticket' WHEN price > 100 AND price <= 500 THEN 'mid_ticket'
            WHEN price > 500 THEN 'high_ticket' END AS price_segment,
       'standard_product' AS product_segment
FROM j
