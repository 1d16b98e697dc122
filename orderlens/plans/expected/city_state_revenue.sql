WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
j AS (SELECT d.order_id, b.customer_city AS city, b.customer_state AS state, i.price + i.freight_value AS tv
      FROM d JOIN order_items i ON d.order_id = i.order_id JOIN buyers b ON d.customer_id = b.customer_id)
SELECT city, state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(tv) AS DECIMAL(28,2)) AS revenue
FROM j GROUP BY city, state ORDER BY sum(tv) DESC NULLS LAST, city NULLS FIRST, state NULLS FIRST LIMIT 10
