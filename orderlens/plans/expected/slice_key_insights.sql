WITH so AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND customer_id IN (SELECT customer_id FROM buyers WHERE customer_state IN ('OE', 'PI', 'OK'))),
d AS (SELECT * FROM so WHERE order_status = 'delivered'),
si AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM so)),
pc AS (SELECT p.product_id, coalesce(c.product_category_name_english, p.product_category_name) AS category,
             c.product_category_name_english IS NOT NULL AS translated
      FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name),
tc AS (SELECT pc.category, sum(i.price) AS revenue
       FROM d JOIN si i ON d.order_id = i.order_id LEFT JOIN pc ON i.product_id = pc.product_id
       WHERE pc.category IS NOT NULL GROUP BY pc.category ORDER BY coalesce(revenue, 0) DESC, pc.category LIMIT 1),
m AS (SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, sum(i.price + i.freight_value) AS revenue
      FROM d JOIN si i ON d.order_id = i.order_id GROUP BY 1),
pm AS (SELECT month, CAST(revenue AS DECIMAL(28,2)) AS revenue FROM m WHERE month IS NOT NULL AND revenue IS NOT NULL
       ORDER BY revenue DESC, month LIMIT 1),
ad AS (SELECT CASE WHEN count(days) > 0 THEN CAST((sign(sum(days) * 10) * ((2 * abs(sum(days) * 10) + (count(days))) // (2 * (count(days))))) AS DOUBLE) / 10 END AS avg_delivery_days FROM (SELECT CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS days FROM d)),
g AS (SELECT customer_id, count(*) AS n FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT count(*) FILTER (WHERE n > 1) AS rep, count(*) AS tot FROM g)
SELECT (SELECT month FROM pm) AS peak_month, (SELECT revenue FROM pm) AS peak_revenue,
       (SELECT category FROM tc) AS top_category, (SELECT CASE WHEN tot > 0 THEN CAST((sign(1000 * rep) * ((2 * abs(1000 * rep) + (tot)) // (2 * (tot)))) AS DOUBLE) / 10 END AS repeat_rate_pct FROM r) AS repeat_rate_pct,
       (SELECT avg_delivery_days FROM ad) AS avg_delivery_days
