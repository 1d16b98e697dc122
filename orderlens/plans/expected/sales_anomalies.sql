WITH o AS (SELECT order_id, CAST(min(order_purchase_timestamp) AS DATE) AS day FROM shop_orders GROUP BY order_id HAVING day IS NOT NULL),
pc AS (SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category
       FROM products LEFT JOIN category_names USING (product_category_name)),
n AS (SELECT category, day, count(DISTINCT order_id) AS orders FROM o JOIN order_items USING (order_id) JOIN pc USING (product_id)
      WHERE category IS NOT NULL GROUP BY category, day),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
g AS (SELECT c.category, d.day, coalesce(orders, 0) AS orders FROM (SELECT DISTINCT category FROM n) c CROSS JOIN d LEFT JOIN n ON n.category = c.category AND n.day = d.day),
b AS (SELECT *,
             list_value(lag(orders, 7) OVER w, lag(orders, 14) OVER w, lag(orders, 21) OVER w, lag(orders, 28) OVER w,
                        lag(orders, 35) OVER w, lag(orders, 42) OVER w, lag(orders, 49) OVER w, lag(orders, 56) OVER w) AS before
      FROM g WINDOW w AS (PARTITION BY category ORDER BY day)),
e AS (SELECT *, list_median(before) AS expected FROM b WHERE day >= (SELECT min(day) + 56 FROM o)),
s AS (SELECT *, (orders - expected) / greatest(1.4826 * list_median(list_transform(before, lambda x: abs(x - expected))), sqrt(greatest(expected, 1))) AS score FROM e)
SELECT category, day, orders, expected, score FROM s WHERE abs(score) > 4
