-- Calendar parts of each order's purchase time.
SELECT order_id,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(day(order_purchase_timestamp) AS INTEGER) AS purchase_day,
       CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dayofweek,
       CAST(quarter(order_purchase_timestamp) AS INTEGER) AS purchase_quarter,
       CAST(weekofyear(order_purchase_timestamp) AS INTEGER) AS purchase_week,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour
FROM store_orders
