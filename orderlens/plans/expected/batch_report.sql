WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
pc AS (SELECT p.product_id, coalesce(c.product_category_name_english, p.product_category_name) AS category,
             c.product_category_name_english IS NOT NULL AS translated
      FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name),
tc AS (SELECT pc.category, CAST(coalesce(sum(i.price), 0) AS DECIMAL(28,2)) AS revenue
       FROM d JOIN order_items i ON d.order_id = i.order_id LEFT JOIN pc ON i.product_id = pc.product_id
       WHERE pc.category IS NOT NULL GROUP BY pc.category ORDER BY revenue DESC, pc.category LIMIT 1),
m AS (SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, sum(i.price + i.freight_value) AS revenue
      FROM d JOIN order_items i ON d.order_id = i.order_id GROUP BY 1),
pm AS (SELECT month, CAST(revenue AS DECIMAL(28,2)) AS revenue FROM m WHERE month IS NOT NULL AND revenue IS NOT NULL
       ORDER BY revenue DESC, month LIMIT 1),
ad AS (SELECT CASE WHEN count(days) > 0 THEN CAST((sign(sum(days) * 10) * ((2 * abs(sum(days) * 10) + (count(days))) // (2 * (count(days))))) AS DOUBLE) / 10 END AS avg_delivery_days FROM (SELECT CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS days FROM d LEFT JOIN order_reviews r ON d.order_id = r.order_id)),
gc AS (SELECT customer_id, count(*) AS n FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT count(*) FILTER (WHERE n > 1) AS rep, count(*) AS tot FROM gc),
x AS (SELECT 1),
g AS (SELECT p.payment_type, coalesce(sum(p.payment_value), 0) AS revenue
      FROM order_payments p JOIN d ON p.order_id = d.order_id WHERE p.payment_type IS NOT NULL GROUP BY p.payment_type),
t AS (SELECT sum(CAST(revenue * 100 AS HUGEINT)) AS total FROM g),
ps AS (SELECT g.payment_type, CAST(g.revenue AS DECIMAL(28,2)) AS revenue,
              CASE WHEN t.total <> 0 THEN CAST((sign(CAST(g.revenue * 100 AS HUGEINT) * 1000) * ((2 * abs(CAST(g.revenue * 100 AS HUGEINT) * 1000) + (t.total)) // (2 * (t.total)))) AS DOUBLE) / 10 END AS share_pct
       FROM g, t),
tp AS (SELECT payment_type, share_pct FROM ps ORDER BY revenue DESC, payment_type LIMIT 1)
SELECT (SELECT category FROM tc) AS top_category, (SELECT revenue FROM tc) AS top_category_revenue,
       (SELECT month FROM pm) AS peak_month, (SELECT revenue FROM pm) AS peak_revenue,
       (SELECT avg_delivery_days FROM ad) AS avg_delivery_days,
       (SELECT CASE WHEN tot > 0 THEN CAST((sign(1000 * rep) * ((2 * abs(1000 * rep) + (tot)) // (2 * (tot)))) AS DOUBLE) / 10 END AS repeat_rate_pct FROM r) AS repeat_rate_pct,
       (SELECT payment_type FROM tp) AS top_payment_type, (SELECT share_pct FROM tp) AS top_payment_share_pct
