WITH d AS (SELECT o.order_id, b.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
           FROM (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL) o
           JOIN buyers b ON o.customer_id = b.customer_id),
c AS (SELECT person, min(month) AS cohort FROM d GROUP BY person),
n AS (SELECT cohort, count(*) AS persons FROM c GROUP BY cohort),
g AS (SELECT cohort, persons, unnest(range(CAST(date_diff('month', cohort, (SELECT max(month) FROM d)) + 1 AS BIGINT))) AS k FROM n),
v AS (SELECT c.cohort, date_diff('month', c.cohort, d.month) AS k, sum(i.price + i.freight_value) AS revenue
      FROM d JOIN c ON d.person IS NOT DISTINCT FROM c.person JOIN order_items i ON d.order_id = i.order_id GROUP BY 1, 2),
s AS (SELECT g.*, coalesce(v.revenue, 0) AS revenue, sum(coalesce(v.revenue, 0)) OVER (PARTITION BY g.cohort ORDER BY g.k) AS total
      FROM g LEFT JOIN v ON g.cohort = v.cohort AND g.k = v.k)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(k AS INT) AS months_since, persons, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(total AS DECIMAL(28,2)) AS cumulative_revenue,
       CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + persons) // (2 * persons) AS DECIMAL(28,0)) / 100 AS DECIMAL(28,2)) AS value_per_person
FROM s
