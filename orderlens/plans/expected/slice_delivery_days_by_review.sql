WITH so AS (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2022-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2024-01-01 00:00:00' AND customer_id IN (SELECT customer_id FROM buyers WHERE customer_state IN ('OE', 'PI', 'OK'))),
d AS (SELECT * FROM so WHERE order_status = 'delivered'),
sr AS (SELECT * FROM order_reviews WHERE order_id IN (SELECT order_id FROM so)),
j AS (SELECT r.review_score, CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS days FROM d LEFT JOIN sr r ON d.order_id = r.order_id)
SELECT review_score, CAST(sum(days) AS DOUBLE) / count(*) AS avg_delivery_days
FROM j WHERE days IS NOT NULL AND review_score IS NOT NULL GROUP BY review_score ORDER BY review_score
