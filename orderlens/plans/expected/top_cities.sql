WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
ot AS (SELECT d.order_id, coalesce(sum(i.price + i.freight_value), 0) AS v FROM d JOIN order_items i ON d.order_id = i.order_id GROUP BY d.order_id),
j AS (SELECT b.customer_city AS city, ot.v FROM ot JOIN d ON ot.order_id = d.order_id JOIN buyers b ON d.customer_id = b.customer_id)
SELECT city, CAST(sum(v) AS DECIMAL(28,2)) AS revenue FROM j WHERE city IS NOT NULL
GROUP BY city ORDER BY sum(v) DESC, city LIMIT 10
