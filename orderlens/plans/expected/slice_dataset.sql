WITH so AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND customer_id IN (SELECT customer_id FROM buyers WHERE customer_state IN ('OE', 'PI', 'OK')))
SELECT * FROM so
