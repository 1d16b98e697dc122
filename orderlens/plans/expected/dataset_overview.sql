WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
iv AS (SELECT d.order_id, i.price + i.freight_value AS tv FROM d JOIN order_items i ON d.order_id = i.order_id),
ot AS (SELECT order_id, coalesce(sum(tv), 0) AS v FROM iv GROUP BY order_id),
aov AS (SELECT CASE WHEN count(*) > 0 THEN CAST(CAST((sign(sum(CAST(v * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(v * 100 AS HUGEINT))) + (count(*))) // (2 * (count(*))))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_order_value FROM ot),
rev AS (SELECT CAST(coalesce(sum(tv), 0) AS DECIMAL(28,2)) AS total_revenue FROM iv)
SELECT CAST((SELECT count(*) FROM d) AS BIGINT) AS delivered_orders, rev.total_revenue, aov.avg_order_value,
       (SELECT CAST(min(order_purchase_timestamp) AS DATE) FROM d) AS first_date,
       (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM d) AS last_date
FROM rev, aov
