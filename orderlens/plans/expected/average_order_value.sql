WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
ot AS (SELECT d.order_id, coalesce(sum(i.price + i.freight_value), 0) AS v FROM d JOIN order_items i ON d.order_id = i.order_id GROUP BY d.order_id),
s AS (SELECT sum(CAST(v * 100 AS HUGEINT)) AS cents, count(*) AS n FROM ot)
SELECT CASE WHEN n > 0 THEN CAST(CAST((sign(cents) * ((2 * abs(cents) + (n)) // (2 * (n)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_order_value FROM s
