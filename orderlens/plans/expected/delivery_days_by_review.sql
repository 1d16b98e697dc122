WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
j AS (SELECT r.review_score, CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS days FROM d LEFT JOIN order_reviews r ON d.order_id = r.order_id)
SELECT review_score, CAST(sum(days) AS DOUBLE) / count(*) AS avg_delivery_days
FROM j WHERE days IS NOT NULL AND review_score IS NOT NULL GROUP BY review_score ORDER BY review_score
