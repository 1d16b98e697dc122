WITH s AS (SELECT *, lower(trim(order_status)) AS status FROM shop_orders),
d AS (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id HAVING count(*) > 1),
p AS (SELECT order_id, 'status spelling' AS problem FROM s WHERE order_status <> status
      UNION SELECT order_id, 'conflicting rows' FROM d
      UNION SELECT order_id, 'no purchase time' FROM s WHERE order_purchase_timestamp IS NULL
      UNION SELECT order_id, 'no delivery time' FROM s WHERE status = 'delivered' AND order_delivered_customer_date IS NULL
      UNION SELECT order_id, 'delivered before purchase' FROM s WHERE order_delivered_customer_date < order_purchase_timestamp
      UNION SELECT order_id, 'canceled but delivered' FROM s WHERE status = 'canceled' AND order_delivered_customer_date IS NOT NULL
      UNION SELECT order_id, 'unknown buyer' FROM s WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = s.customer_id)
      UNION SELECT order_id, 'no items' FROM s WHERE status = 'delivered' AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = s.order_id)
      UNION SELECT order_id, 'no price' FROM s JOIN order_items USING (order_id) WHERE price IS NULL OR freight_value IS NULL),
v AS (SELECT order_id, sum(price + freight_value) AS value FROM order_items GROUP BY order_id)
SELECT order_id, problem, CAST(coalesce(value, 0) AS DECIMAL(28,2)) AS revenue FROM p LEFT JOIN v USING (order_id)
