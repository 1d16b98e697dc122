WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered')
SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
       strftime(order_purchase_timestamp, '%Y-%m') AS month, dayname(order_purchase_timestamp) AS weekday,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS delivery_days_exact, CAST(CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS INTEGER) AS delivery_days FROM d
