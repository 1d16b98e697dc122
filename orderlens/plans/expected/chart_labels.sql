WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
m AS (SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS item, coalesce(sum(i.price + i.freight_value), 0) AS value
      FROM d JOIN order_items i ON d.order_id = i.order_id WHERE d.order_purchase_timestamp IS NOT NULL GROUP BY 1),
c AS (SELECT coalesce(c.product_category_name_english, p.product_category_name) AS item, coalesce(sum(i.price), 0) AS value
      FROM d JOIN order_items i ON d.order_id = i.order_id JOIN products p ON i.product_id = p.product_id
      LEFT JOIN category_names c ON p.product_category_name = c.product_category_name GROUP BY 1 HAVING item IS NOT NULL),
v AS (SELECT d.order_id, coalesce(sum(i.price + i.freight_value), 0) AS value FROM d JOIN order_items i ON d.order_id = i.order_id GROUP BY 1),
t AS (SELECT b.customer_city AS item, sum(v.value) AS value FROM d JOIN v ON d.order_id = v.order_id
      JOIN buyers b ON d.customer_id = b.customer_id WHERE b.customer_city IS NOT NULL GROUP BY 1),
a AS (SELECT 'monthly_revenue' AS chart, row_number() OVER (ORDER BY item) AS position, item, value, 1000 AS unit FROM m
      UNION ALL SELECT 'top_categories', row_number() OVER (ORDER BY value DESC, item), item, value, 100000 FROM c
      UNION ALL SELECT 'top_cities', row_number() OVER (ORDER BY value DESC, item), item, value, 100000 FROM t),
-- Whole units (thousands, or tenths of a million), rounded halves to even.
u AS (SELECT *, CAST(value * 100 AS HUGEINT) // (unit * 100) AS q, CAST(value * 100 AS HUGEINT) % (unit * 100) AS r FROM a),
w AS (SELECT *, q + CASE WHEN 2 * r > unit * 100 OR (2 * r = unit * 100 AND q % 2 = 1) THEN 1 ELSE 0 END AS shown FROM u)
SELECT chart, CAST(position AS INT) AS position, item, CAST(value AS DECIMAL(28,2)) AS value,
       CASE WHEN chart = 'monthly_revenue' THEN 'R$' || shown || 'K' ELSE 'R$' || shown // 10 || '.' || shown % 10 || 'M' END AS label
FROM w WHERE chart = 'monthly_revenue' OR position <= 10
