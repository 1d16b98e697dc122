WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
p AS (SELECT order_id, sum(price) AS ps, sum(freight_value) AS fs FROM order_items WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY order_id),
j AS (SELECT d.order_id, b.customer_state, strftime(d.order_purchase_timestamp, '%Y-%m') AS month, p.ps, p.fs
      FROM d JOIN p ON d.order_id = p.order_id JOIN buyers b ON d.customer_id = b.customer_id),
g AS (SELECT customer_state, month, count(DISTINCT order_id) AS n,
             CAST(sum(ps) AS DECIMAL(28,2)) AS price, CAST(sum(fs) AS DECIMAL(28,2)) AS freight
      FROM j GROUP BY customer_state, month),
w AS (SELECT *, CAST(freight * 100 AS HUGEINT) * 10000 AS f, CAST(price * 100 AS HUGEINT) AS q FROM g)
SELECT customer_state, month, CAST(n AS BIGINT) AS orders, price, freight,
       CASE WHEN q <> 0 THEN CAST((sign(f) * sign(q) * ((2 * abs(f) + abs(q)) // (2 * abs(q)))) AS DOUBLE) / 100 END AS freight_pct
FROM w ORDER BY customer_state NULLS FIRST, month
