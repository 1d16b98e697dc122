WITH so AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND customer_id IN (SELECT customer_id FROM buyers WHERE customer_state IN ('OE', 'PI', 'OK'))),
d AS (SELECT * FROM so WHERE order_status = 'delivered'),
si AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM so)),
pc AS (SELECT p.product_id, coalesce(c.product_category_name_english, p.product_category_name) AS category,
             c.product_category_name_english IS NOT NULL AS translated
      FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name),
j AS (SELECT i.price, pc.category FROM d JOIN si i ON d.order_id = i.order_id LEFT JOIN pc ON i.product_id = pc.product_id)
SELECT category, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue
FROM j WHERE category IS NOT NULL GROUP BY category ORDER BY revenue DESC, category LIMIT 10
