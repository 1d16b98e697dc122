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
       CAST(count(DISTINCT CASE WHEN off = 6 THEN p.k END) AS BIGINT) AS m6
FROM o p GROUP BY cohort),
top AS (SELECT * FROM cm ORDER BY cohort_month LIMIT 12)
SELECT cohort_month,
       CAST((((1000 * m0) // (m0)) + case when 2 * ((1000 * m0) - ((1000 * m0) // (m0)) * (m0)) > (m0) or (2 * ((1000 * m0) - ((1000 * m0) // (m0)) * (m0)) = (m0) and ((1000 * m0) // (m0)) % 2 = 1) then 1 else 0 end) AS DOUBLE) / 10 AS m0,
       CAST((((1000 * m1) // (m0)) + case when 2 * ((1000 * m1) - ((1000 * m1) // (m0)) * (m0)) > (m0) or (2 * ((1000 * m1) - ((1000 * m1) // (m0)) * (m0)) = (m0) and ((1000 * m1) // (m0)) % 2 = 1) then 1 else 0 end) AS DOUBLE) / 10 AS m1,
       CAST((((1000 * m2) // (m0)) + case when 2 * ((1000 * m2) - ((1000 * m2) // (m0)) * (m0)) > (m0) or (2 * ((1000 * m2) - ((1000 * m2) // (m0)) * (m0)) = (m0) and ((1000 * m2) // (m0)) % 2 = 1) then 1 else 0 end) AS DOUBLE) / 10 AS m2,
       CAST((((1000 * m3) // (m0)) + case when 2 * ((1000 * m3) - ((1000 * m3) // (m0)) * (m0)) > (m0) or (2 * ((1000 * m3) - ((1000 * m3) // (m0)) * (m0)) = (m0) and ((1000 * m3) // (m0)) % 2 = 1) then 1 else 0 end) AS DOUBLE) / 10 AS m3,
       CAST((((1000 * m4) // (m0)) + case when 2 * ((1000 * m4) - ((1000 * m4) // (m0)) * (m0)) > (m0) or (2 * ((1000 * m4) - ((1000 * m4) // (m0)) * (m0)) = (m0) and ((1000 * m4) // (m0)) % 2 = 1) then 1 else 0 end) AS DOUBLE) / 10 AS m4,
       CAST((((1000 * m5) // (m0)) + case when 2 * ((1000 * m5) - ((1000 * m5) // (m0)) * (m0)) > (m0) or (2 * ((1000 * m5) - ((1000 * m5) // (m0)) * (m0)) = (m0) and ((1000 * m5) // (m0)) % 2 = 1) then 1 else 0 end) AS DOUBLE) / 10 AS m5,
       CAST((((1000 * m6) // (m0)) + case when 2 * ((1000 * m6) - ((1000 * m6) // (m0)) * (m0)) > (m0) or (2 * ((1000 * m6) - ((1000 * m6) // (m0)) * (m0)) = (m0) and ((1000 * m6) // (m0)) % 2 = 1) then 1 else 0 end) AS DOUBLE) / 10 AS m6
FROM top ORDER BY cohort_month
