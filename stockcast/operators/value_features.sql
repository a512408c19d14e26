-- Volume, price plus freight and ratios to price per distinct item.
WITH i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT order_id, payment_value FROM order_payments WHERE payment_sequential = 1)
SELECT i.order_id, i.order_item_id,
       pr.product_length_cm * pr.product_height_cm * pr.product_width_cm AS product_volume_cm3,
       CAST(i.price + i.freight_value AS DOUBLE) AS total_order_value,
       CASE WHEN i.price <> 0 THEN CAST(((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) + CASE WHEN 2 * ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) - ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) * CAST(round(i.price * 100) AS HUGEINT)) > CAST(round(i.price * 100) AS HUGEINT) THEN 1 WHEN 2 * ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) - ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) * CAST(round(i.price * 100) AS HUGEINT)) = CAST(round(i.price * 100) AS HUGEINT) THEN ((CAST(round(i.freight_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) % 2 ELSE 0 END AS DOUBLE) / 10000 END
           AS freight_ratio,
       CASE WHEN i.price <> 0 THEN CAST(((CAST(round(p.payment_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) + CASE WHEN 2 * ((CAST(round(p.payment_value * 100) AS HUGEINT) * 10000) - ((CAST(round(p.payment_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) * CAST(round(i.price * 100) AS HUGEINT)) > CAST(round(i.price * 100) AS HUGEINT) THEN 1 WHEN 2 * ((CAST(round(p.payment_value * 100) AS HUGEINT) * 10000) - ((CAST(round(p.payment_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) * CAST(round(i.price * 100) AS HUGEINT)) = CAST(round(i.price * 100) AS HUGEINT) THEN ((CAST(round(p.payment_value * 100) AS HUGEINT) * 10000) // CAST(round(i.price * 100) AS HUGEINT)) % 2 ELSE 0 END AS DOUBLE) / 10000 END
           AS payment_price_ratio
FROM i LEFT JOIN products pr ON i.product_id = pr.product_id LEFT JOIN p ON i.order_id = p.order_id
