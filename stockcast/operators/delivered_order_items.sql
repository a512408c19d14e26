-- Items of delivered orders with their category as stored.
SELECT i.order_id, i.order_item_id, o.order_purchase_timestamp, lower(regexp_replace(o.order_status, '^[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS order_status,
       i.product_id, p.product_category_name, i.price, i.freight_value
FROM order_items i JOIN store_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE lower(regexp_replace(o.order_status, '^[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'delivered' AND p.product_category_name IS NOT NULL
