WITH d AS (SELECT DISTINCT * FROM shop_orders),
g AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, order_status, count(*) AS n FROM d GROUP BY 1, 2),
w AS (SELECT *, sum(n) OVER (PARTITION BY month) AS t FROM g)
SELECT month, order_status, CAST(n AS BIGINT) AS orders,
       CAST(((2 * n * 1000 + t) // (2 * t)) AS DOUBLE) / 10 AS share_pct
FROM w ORDER BY month NULLS FIRST, order_status NULLS FIRST
