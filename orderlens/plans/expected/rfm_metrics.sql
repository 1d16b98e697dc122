WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
rm AS (SELECT d.customer_id AS customer_id, max(d.order_purchase_timestamp) AS last_purchase,
             count(DISTINCT d.order_id) AS frequency, sum(i.price + i.freight_value) AS monetary
      FROM d JOIN order_items i ON d.order_id = i.order_id  GROUP BY d.customer_id)
SELECT customer_id, last_purchase, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(28,2)) AS monetary FROM rm
