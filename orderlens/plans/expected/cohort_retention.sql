WITH p AS (SELECT DISTINCT customer_id AS k, date_trunc('month', order_purchase_timestamp) AS m FROM shop_orders
      WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT k, min(m) AS cohort FROM p GROUP BY k),
cd AS (SELECT f.cohort, p.m, count(DISTINCT p.k) AS customers FROM p JOIN f ON p.k = f.k GROUP BY f.cohort, p.m),
cs AS (SELECT cohort, customers AS cohort_customers FROM cd WHERE cohort = m)
SELECT strftime(cd.cohort, '%Y-%m') AS cohort_month, strftime(cd.m, '%Y-%m') AS order_month,
       CAST(cd.customers AS BIGINT) AS customers, CAST(cs.cohort_customers AS BIGINT) AS cohort_customers,
       CAST((sign(1000 * cd.customers) * ((2 * abs(1000 * cd.customers) + (cs.cohort_customers)) // (2 * (cs.cohort_customers)))) AS DOUBLE) / 10 AS retention_rate
FROM cd JOIN cs ON cd.cohort = cs.cohort ORDER BY 1, 2
