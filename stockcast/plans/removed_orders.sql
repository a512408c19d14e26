-- Ids of the orders cleaning removes.
SELECT DISTINCT order_id FROM store_orders
WHERE lower(regexp_replace(order_status, '^[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'delivered' AND order_delivered_customer_date IS NULL
