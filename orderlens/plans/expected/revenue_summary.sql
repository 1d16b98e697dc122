WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
j AS (SELECT d.order_id, i.price + i.freight_value AS tv FROM d JOIN order_items i ON d.order_id = i.order_id),
s AS (SELECT count(DISTINCT order_id) AS n, sum(tv) AS rev, count(tv) AS c, sum(CAST(tv * 100 AS HUGEINT)) AS cents FROM j)
SELECT CAST(n AS BIGINT) AS total_orders, CAST(rev AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN c > 0 THEN CAST(CAST((sign(cents) * ((2 * abs(cents) + (c)) // (2 * (c)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_item_value
FROM s
