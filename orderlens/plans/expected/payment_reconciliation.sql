WITH i AS (SELECT order_id, count(*) AS n, CASE WHEN count(*) = count(price + freight_value) THEN sum(price + freight_value) END AS charged
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, count(*) AS n, CASE WHEN count(*) = count(payment_value) THEN sum(payment_value) END AS paid
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
k AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments),
a AS (SELECT k.order_id, k.order_id IN (SELECT order_id FROM shop_orders) AS known_order, i.n AS items, p.n AS payments,
             CASE WHEN i.n IS NULL THEN 0 ELSE i.charged END AS charged, CASE WHEN p.n IS NULL THEN 0 ELSE p.paid END AS paid
      FROM k LEFT JOIN i ON k.order_id = i.order_id LEFT JOIN p ON k.order_id = p.order_id)
SELECT order_id, known_order, CAST(charged AS DECIMAL(28,2)) AS charged, CAST(paid AS DECIMAL(28,2)) AS paid,
       CAST(paid - charged AS DECIMAL(28,2)) AS difference,
       CASE WHEN items IS NULL THEN 'no items' WHEN payments IS NULL THEN 'no payment' WHEN paid - charged IS NULL THEN 'unknown'
            WHEN paid = charged THEN 'matched' WHEN paid < charged THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM a
