-- Every order with its payment of sequence 1.
WITH p AS (
    SELECT DISTINCT order_id, payment_type, payment_installments, payment_value
    FROM order_payments WHERE payment_sequential = 1
)
SELECT o.order_id, p.payment_type, p.payment_installments, p.payment_value
FROM store_orders o LEFT JOIN p ON o.order_id = p.order_id
