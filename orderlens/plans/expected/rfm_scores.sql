WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
rm AS (SELECT d.customer_id AS customer_id, max(d.order_purchase_timestamp) AS last_purchase,
             count(DISTINCT d.order_id) AS frequency, sum(i.price + i.freight_value) AS monetary
      FROM d JOIN order_items i ON d.order_id = i.order_id  GROUP BY d.customer_id),
sc AS (SELECT *,
        CAST(CASE WHEN last_purchase IS NULL THEN 1
             WHEN epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_purchase) <= 90 * 86400000000 THEN 3
             WHEN epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_purchase) <= 180 * 86400000000 THEN 2 ELSE 1 END AS INTEGER) AS recency_score,
        CAST(CASE WHEN frequency >= 2 THEN 2 ELSE 1 END AS INTEGER) AS freq_score,
        CAST(CASE WHEN monetary >= 500 THEN 3 WHEN monetary >= 200 THEN 2 ELSE 1 END AS INTEGER) AS monetary_score
      FROM rm),
seg AS (SELECT *, CASE WHEN recency_score = 3 AND freq_score = 2 THEN 'Champions'
                       WHEN recency_score >= 2 AND freq_score = 2 THEN 'Loyal Customers'
                       WHEN recency_score = 3 THEN 'Recent Customers'
                       WHEN recency_score = 1 AND freq_score = 1 THEN 'At Risk'
                       ELSE 'Need Attention' END AS segment FROM sc)
SELECT customer_id, last_purchase, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(28,2)) AS monetary,
       recency_score, freq_score, monetary_score, segment FROM seg
