WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
g AS (SELECT customer_id, count(*) AS n FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT count(*) FILTER (WHERE n > 1) AS rep, count(*) AS tot FROM g)
SELECT CASE WHEN tot > 0 THEN CAST((sign(1000 * rep) * ((2 * abs(1000 * rep) + (tot)) // (2 * (tot)))) AS DOUBLE) / 10 END AS repeat_rate_pct FROM r
