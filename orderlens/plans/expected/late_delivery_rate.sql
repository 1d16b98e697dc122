WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
s AS (SELECT DISTINCT order_id, review_score FROM order_reviews WHERE review_score IS NOT NULL),
j AS (SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, s.review_score,
             CAST(d.order_delivered_customer_date AS DATE) > CAST(d.order_estimated_delivery_date AS DATE) AS late
      FROM d LEFT JOIN s ON d.order_id = s.order_id),
g AS (SELECT month, review_score, count(*) AS n, count(*) FILTER (WHERE late) AS k FROM j GROUP BY month, review_score)
SELECT month, review_score, CAST(n AS BIGINT) AS delivered_orders, CAST(k AS BIGINT) AS late_orders,
       CASE WHEN n > 0 THEN CAST(((2 * k * 1000 + n) // (2 * n)) AS DOUBLE) / 10 END AS late_pct
FROM g ORDER BY month NULLS FIRST, review_score NULLS FIRST
