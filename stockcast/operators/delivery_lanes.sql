-- uses: standardize_addresses
-- Distance, freight, delivery time and lateness per seller state and customer state.
WITH places AS (
    SELECT DISTINCT * FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
),
zips AS (
    SELECT CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zip, avg(lat) AS lat, avg(lng) AS lng
    FROM (SELECT trim(geolocation_zip_code_prefix, ' ' || chr(9) || chr(10) || chr(13)) AS z,
                 CAST(geolocation_lat AS DOUBLE) AS lat, CAST(geolocation_lng AS DOUBLE) AS lng FROM places)
    GROUP BY 1
),
parties AS (SELECT a.*, z.lat, z.lng FROM standardize_addresses a LEFT JOIN zips z ON a.zip_code_prefix = z.zip),
i AS (SELECT DISTINCT * FROM order_items),
o AS (
    SELECT order_id, customer_id, order_delivered_customer_date > order_estimated_delivery_date AS late,
           floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS days
    FROM store_orders WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
j AS (
    SELECT s.state AS seller_state, c.state AS customer_state, i.freight_value, o.days, o.late,
           2 * 6371 * asin(sqrt(sin(radians(c.lat - s.lat) / 2) ** 2
               + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2)) AS km
    FROM i JOIN o ON i.order_id = o.order_id
    JOIN parties c ON c.party = 'customer' AND c.party_id = o.customer_id
    JOIN parties s ON s.party = 'seller' AND s.party_id = i.seller_id
)
SELECT seller_state, customer_state, count(*) AS items, count(km) AS located_items, avg(km) AS mean_distance_km,
       avg(CAST(freight_value AS DOUBLE)) AS mean_freight, avg(days) AS mean_delivery_days, avg(CAST(late AS INTEGER)) AS late_share
FROM j GROUP BY ALL
