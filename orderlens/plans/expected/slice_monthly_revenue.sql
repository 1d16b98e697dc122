WITH so AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND customer_id IN (SELECT customer_id FROM buyers WHERE customer_state IN ('OE', 'PI', 'OK'))),
d AS (SELECT * FROM so WHERE order_status = 'delivered'),
si AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM so)),
m AS (SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, sum(i.price + i.freight_value) AS revenue
      FROM d JOIN si i ON d.order_id = i.order_id GROUP BY 1)
SELECT month, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue FROM m WHERE month IS NOT NULL ORDER BY month
