WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
dd AS (SELECT order_id, CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS days FROM d),
p AS (SELECT seller_id, order_id, count(*) AS n, sum(price + freight_value) AS v FROM order_items GROUP BY seller_id, order_id),
j AS (SELECT p.seller_id, p.order_id, p.n, p.v, dd.days FROM p JOIN dd ON p.order_id = dd.order_id),
g AS (SELECT seller_id, count(DISTINCT order_id) AS orders, sum(n) AS items, CAST(sum(v) AS DECIMAL(28,2)) AS revenue,
             sum(days) AS s, count(days) AS c
      FROM j GROUP BY seller_id)
SELECT seller_id, CAST(orders AS BIGINT) AS orders, CAST(items AS BIGINT) AS items, revenue,
       CASE WHEN c > 0 THEN CAST((sign(s * 10) * ((2 * abs(s * 10) + c) // (2 * c))) AS DOUBLE) / 10 END AS avg_delivery_days
FROM g ORDER BY revenue DESC NULLS LAST, seller_id NULLS FIRST
