WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
j AS (SELECT d.order_id, i.price, c.product_category_name_english AS category
      FROM d JOIN order_items i ON d.order_id = i.order_id
      JOIN products p ON i.product_id = p.product_id
      JOIN category_names c ON p.product_category_name = c.product_category_name),
g AS (SELECT category, count(DISTINCT order_id) AS oc, sum(price) AS rev, count(price) AS n,
             sum(CAST(price * 100 AS HUGEINT)) AS cents FROM j GROUP BY category)
SELECT category, CAST(oc AS BIGINT) AS order_count, CAST(rev AS DECIMAL(28,2)) AS category_revenue,
       CASE WHEN n > 0 THEN CAST(CAST((sign(cents) * ((2 * abs(cents) + (n)) // (2 * (n)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END AS avg_item_price
FROM g ORDER BY rev DESC NULLS LAST, category LIMIT 15
