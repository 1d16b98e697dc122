SELECT 'shop_orders' AS table_name, 'order_id' AS key_column,
       CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(DISTINCT order_id) FROM shop_orders) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM shop_orders o WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS key_column,
       CAST((SELECT count(*) FROM order_items) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM order_items WHERE order_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(DISTINCT order_id) FROM order_items) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM order_items c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS key_column,
       CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM order_payments WHERE order_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(DISTINCT order_id) FROM order_payments) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM order_payments c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_column,
       CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM order_reviews WHERE review_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(DISTINCT review_id) FROM order_reviews) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM order_reviews c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'buyers' AS table_name, 'customer_id' AS key_column,
       CAST((SELECT count(*) FROM buyers) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM buyers WHERE customer_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(DISTINCT customer_id) FROM buyers) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST(NULL AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_column,
       CAST((SELECT count(*) FROM products) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM products WHERE product_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(DISTINCT product_id) FROM products) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST(NULL AS BIGINT) AS orphan_rows
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS key_column,
       CAST((SELECT count(*) FROM category_names) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM category_names WHERE product_category_name IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(DISTINCT product_category_name) FROM category_names) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST(NULL AS BIGINT) AS orphan_rows
