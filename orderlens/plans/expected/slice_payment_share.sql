WITH so AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND customer_id IN (SELECT customer_id FROM buyers WHERE customer_state IN ('OE', 'PI', 'OK'))),
d AS (SELECT * FROM so WHERE order_status = 'delivered'),
sp AS (SELECT * FROM order_payments WHERE order_id IN (SELECT order_id FROM so)),
g AS (SELECT p.payment_type, coalesce(sum(p.payment_value), 0) AS revenue
      FROM sp p JOIN d ON p.order_id = d.order_id WHERE p.payment_type IS NOT NULL GROUP BY p.payment_type),
t AS (SELECT sum(CAST(revenue * 100 AS HUGEINT)) AS total FROM g),
ps AS (SELECT g.payment_type, CAST(g.revenue AS DECIMAL(28,2)) AS revenue,
              CASE WHEN t.total <> 0 THEN CAST((sign(CAST(g.revenue * 100 AS HUGEINT) * 1000) * ((2 * abs(CAST(g.revenue * 100 AS HUGEINT) * 1000) + (t.total)) // (2 * (t.total)))) AS DOUBLE) / 10 END AS share_pct
       FROM g, t)
SELECT * FROM ps ORDER BY revenue DESC, payment_type
