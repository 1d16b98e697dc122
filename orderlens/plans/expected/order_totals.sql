WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
ot AS (SELECT d.order_id, coalesce(sum(i.price + i.freight_value), 0) AS v FROM d JOIN order_items i ON d.order_id = i.order_id GROUP BY d.order_id)
SELECT order_id, CAST(v AS DECIMAL(28,2)) AS order_value FROM ot
