WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, ca.n AS orders_a, cb.n AS orders_b,
       orders * (SELECT count(DISTINCT order_id) FROM b) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM t JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b
