SELECT 'shop_orders' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM order_items
UNION ALL
SELECT 'order_payments' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM order_reviews
UNION ALL
SELECT 'buyers' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM buyers
UNION ALL
SELECT 'products' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'category_names' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM category_names
