WITH d AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered'),
n AS (SELECT product_category_name, min(product_category_name_english) AS english FROM category_names GROUP BY product_category_name),
pc AS (SELECT p.product_id, coalesce(n.english, p.product_category_name) AS category
       FROM products p LEFT JOIN n ON p.product_category_name = n.product_category_name),
pairs AS (SELECT DISTINCT i.order_id, pc.category FROM order_items i LEFT JOIN pc ON i.product_id = pc.product_id
          WHERE i.order_id IN (SELECT order_id FROM d)),
s AS (SELECT order_id, count(*) AS rc, sum(review_score) AS ss, count(*) FILTER (WHERE review_score <= 2) AS lc
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score IS NOT NULL)
      GROUP BY order_id),
g AS (SELECT pairs.category, count(*) AS n, count(s.rc) AS ro, coalesce(sum(s.rc), 0) AS r,
             CAST(sum(s.ss) AS HUGEINT) AS ss, CAST(sum(s.lc) AS HUGEINT) AS lc
      FROM pairs LEFT JOIN s ON pairs.order_id = s.order_id GROUP BY pairs.category)
SELECT category, CAST(n AS BIGINT) AS orders, CAST(ro AS BIGINT) AS reviewed_orders, CAST(r AS BIGINT) AS reviews,
       CASE WHEN r > 0 THEN CAST((sign(ss * 100) * ((2 * abs(ss * 100) + r) // (2 * r))) AS DOUBLE) / 100 END AS avg_score,
       CASE WHEN r > 0 THEN CAST(((2 * lc * 1000 + r) // (2 * r)) AS DOUBLE) / 10 END AS low_score_pct
FROM g ORDER BY n DESC, category NULLS FIRST
