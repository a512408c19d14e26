-- uses: repair_product_category
-- Orders, delivered and expected orders per month and category, as known on 1 August 2018.
WITH o AS (
    SELECT order_id, order_purchase_timestamp AS t,
           coalesce(lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date < TIMESTAMP '2018-08-01', false) AS known,
           floor((epoch_us(TIMESTAMP '2018-08-01') - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS age,
           floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS took
    FROM store_orders WHERE order_purchase_timestamp < TIMESTAMP '2018-08-01'
),
s AS (
    SELECT DISTINCT o.*, p.product_category_name
    FROM o JOIN order_items i ON o.order_id = i.order_id JOIN repair_product_category p ON i.product_id = p.product_id
),
m AS (SELECT DISTINCT order_id, known, took FROM s WHERE age >= 90),
a AS (SELECT DISTINCT age FROM s WHERE NOT known),
c AS (
    SELECT a.age, coalesce(count(*) FILTER (m.known) / nullif(count(m.order_id), 0), 0) AS chance
    FROM a LEFT JOIN m ON NOT m.known OR m.took >= a.age GROUP BY a.age
)
SELECT CAST(date_trunc('month', t) AS DATE) AS year_month, product_category_name, count(*) AS orders,
       count(*) FILTER (known) AS known_demand, sum(CASE WHEN known THEN 1.0 ELSE coalesce(chance, 0) END) AS expected_demand
FROM s LEFT JOIN c ON s.age = c.age GROUP BY 1, 2
