WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
j AS (SELECT d.order_id, b.customer_state AS state, strftime(d.order_purchase_timestamp, '%Y-%m') AS month,
             i.price + i.freight_value AS tv
      FROM d JOIN order_items i ON d.order_id = i.order_id LEFT JOIN buyers b ON d.customer_id = b.customer_id)
SELECT state, month, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, CAST(sum(tv) AS DECIMAL(28,2)) AS revenue
FROM j GROUP BY state, month
