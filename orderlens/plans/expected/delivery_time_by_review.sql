WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL),
j AS (SELECT r.review_score, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) AS us FROM o JOIN order_reviews r ON o.order_id = r.order_id),
g AS (SELECT review_score, count(*) AS n, sum(us) AS s, count(us) AS c FROM j GROUP BY review_score)
SELECT review_score, CAST(n AS BIGINT) AS order_count,
       CASE WHEN c > 0 THEN CAST((sign(CAST(s AS HUGEINT) * 10) * ((2 * abs(CAST(s AS HUGEINT) * 10) + (CAST(c AS HUGEINT) * 86400000000)) // (2 * (CAST(c AS HUGEINT) * 86400000000)))) AS DOUBLE) / 10 END AS avg_delivery_days
FROM g ORDER BY review_score NULLS FIRST
