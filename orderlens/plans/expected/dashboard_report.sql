WITH so AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND customer_id IN (SELECT customer_id FROM buyers WHERE customer_state IN ('OE', 'PI', 'OK'))),
d AS (SELECT * FROM so WHERE order_status = 'delivered'),
si AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM so)),
iv AS (SELECT d.order_id, i.price + i.freight_value AS tv FROM d JOIN si i ON d.order_id = i.order_id),
ot AS (SELECT order_id, coalesce(sum(tv), 0) AS v FROM iv GROUP BY order_id),
aov AS (SELECT CASE WHEN count(*) > 0 THEN CAST(CAST((sign(sum(CAST(v * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(v * 100 AS HUGEINT))) + (count(*))) // (2 * (count(*))))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_order_value FROM ot),
rev AS (SELECT CAST(coalesce(sum(tv), 0) AS DECIMAL(28,2)) AS total_revenue FROM iv),
g AS (SELECT customer_id, count(*) AS n FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT count(*) FILTER (WHERE n > 1) AS rep, count(*) AS tot FROM g)
SELECT rev.total_revenue, CAST((SELECT count(DISTINCT order_id) FROM d) AS BIGINT) AS total_orders,
       aov.avg_order_value, CASE WHEN tot > 0 THEN CAST((sign(1000 * rep) * ((2 * abs(1000 * rep) + (tot)) // (2 * (tot)))) AS DOUBLE) / 10 END AS repeat_rate_pct
FROM rev, aov, r
