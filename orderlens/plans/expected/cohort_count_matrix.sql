WITH p AS (SELECT DISTINCT customer_id AS k, date_trunc('month', order_purchase_timestamp) AS m FROM shop_orders
      WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT k, min(m) AS cohort FROM p GROUP BY k),
o AS (SELECT p.k, f.cohort, (year(p.m) * 12 + month(p.m)) - (year(f.cohort) * 12 + month(f.cohort)) AS off
      FROM p JOIN f ON p.k = f.k),
cm AS (SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(count(DISTINCT CASE WHEN off = 0 THEN p.k END) AS BIGINT) AS m0,
       CAST(count(DISTINCT CASE WHEN off = 1 THEN p.k END) AS BIGINT) AS m1,
       CAST(count(DISTINCT CASE WHEN off = 2 THEN p.k END) AS BIGINT) AS m2,
       CAST(count(DISTINCT CASE WHEN off = 3 THEN p.k END) AS BIGINT) AS m3,
       CAST(count(DISTINCT CASE WHEN off = 4 THEN p.k END) AS BIGINT) AS m4,
       CAST(count(DISTINCT CASE WHEN off = 5 THEN p.k END) AS BIGINT) AS m5,
       CAST(count(DISTINCT CASE WHEN off = 6 THEN p.k END) AS BIGINT) AS m6,
       CAST(count(DISTINCT CASE WHEN off = 7 THEN p.k END) AS BIGINT) AS m7,
       CAST(count(DISTINCT CASE WHEN off = 8 THEN p.k END) AS BIGINT) AS m8,
       CAST(count(DISTINCT CASE WHEN off = 9 THEN p.k END) AS BIGINT) AS m9,
       CAST(count(DISTINCT CASE WHEN off = 10 THEN p.k END) AS BIGINT) AS m10,
       CAST(count(DISTINCT CASE WHEN off = 11 THEN p.k END) AS BIGINT) AS m11
FROM o p GROUP BY cohort)
SELECT * FROM cm ORDER BY cohort_month
