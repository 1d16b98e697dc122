WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
j AS (SELECT p.* FROM order_payments p JOIN d ON p.order_id = d.order_id),
g AS (SELECT payment_type, count(DISTINCT order_id) AS oc, sum(payment_value) AS rev,
             sum(payment_installments) AS inst, count(payment_installments) AS ni FROM j GROUP BY payment_type)
SELECT payment_type, CAST(oc AS BIGINT) AS order_count, CAST(rev AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN ni > 0 THEN CAST((sign(CAST(inst AS HUGEINT) * 10) * ((2 * abs(CAST(inst AS HUGEINT) * 10) + (ni)) // (2 * (ni)))) AS DOUBLE) / 10 END AS avg_installments
FROM g ORDER BY rev DESC NULLS LAST, payment_type NULLS FIRST
