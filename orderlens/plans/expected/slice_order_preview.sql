WITH so AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND customer_id IN (SELECT customer_id FROM buyers WHERE customer_state IN ('OE', 'PI', 'OK'))),
d AS (SELECT * FROM so WHERE order_status = 'delivered'),
f AS (SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
       strftime(order_purchase_timestamp, '%Y-%m') AS month, dayname(order_purchase_timestamp) AS weekday,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS delivery_days_exact, CAST(CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS INTEGER) AS delivery_days FROM d)
SELECT order_id, customer_id, month, delivery_days FROM f ORDER BY order_id LIMIT 100
