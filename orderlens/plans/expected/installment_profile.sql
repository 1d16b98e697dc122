WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
j AS (SELECT p.* FROM order_payments p JOIN d ON p.order_id = d.order_id),
g AS (SELECT payment_type, payment_installments, count(*) AS n, sum(payment_value) AS v, count(payment_value) AS c
      FROM j GROUP BY payment_type, payment_installments),
w AS (SELECT *, CAST(v * 100 AS HUGEINT) AS cents, sum(n) OVER (PARTITION BY payment_type) AS t FROM g)
SELECT payment_type, payment_installments, CAST(n AS BIGINT) AS payments, CAST(v AS DECIMAL(28,2)) AS total_value,
       CASE WHEN c > 0 THEN CAST(CAST((sign(cents) * ((2 * abs(cents) + c) // (2 * c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_value,
       CAST(((2 * n * 1000 + t) // (2 * t)) AS DOUBLE) / 10 AS share_pct
FROM w ORDER BY payment_type NULLS FIRST, payment_installments NULLS FIRST
