WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
pc AS (SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category
       FROM products LEFT JOIN category_names USING (product_category_name)),
j AS (SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month, customer_state AS state, category, price, freight_value
      FROM d JOIN order_items USING (order_id) LEFT JOIN buyers USING (customer_id) LEFT JOIN pc USING (product_id))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END) AS split_by,
       month, state, category, count(DISTINCT order_id) AS orders, CAST(sum(price + freight_value) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS price_revenue
FROM j GROUP BY CUBE (month, state, category) HAVING count(*) > 0
