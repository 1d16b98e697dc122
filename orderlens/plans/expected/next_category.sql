WITH pc AS (SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category
       FROM products LEFT JOIN category_names USING (product_category_name)),
c AS (SELECT DISTINCT order_id, category FROM order_items JOIN pc USING (product_id) WHERE category IS NOT NULL),
o AS (SELECT customer_unique_id AS person, order_id, min(order_purchase_timestamp) AS placed FROM shop_orders JOIN buyers USING (customer_id)
      WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_id IN (SELECT order_id FROM c) GROUP BY person, order_id),
n AS (SELECT order_id, lead(order_id) OVER (PARTITION BY person ORDER BY placed, order_id) AS next_id FROM o),
t AS (SELECT a.category, b.category AS next_category, count(*) AS transitions
      FROM n JOIN c a ON a.order_id = n.order_id JOIN c b ON b.order_id = n.next_id GROUP BY ALL),
s AS (SELECT *, transitions / sum(transitions) OVER (PARTITION BY category) AS share FROM t)
SELECT category, next_category, transitions, share,
       share / (sum(transitions) OVER (PARTITION BY next_category) / sum(transitions) OVER ()) AS lift FROM s
