WITH o AS (SELECT order_id, CAST(min(order_purchase_timestamp) AS DATE) AS placed, CAST(min(order_delivered_customer_date) AS DATE) AS delivered,
             CAST(max(order_estimated_delivery_date) AS DATE) AS promised
      FROM shop_orders GROUP BY order_id
      HAVING placed IS NOT NULL AND NOT bool_or(order_status IN ('canceled', 'unavailable'))
         AND NOT (bool_or(order_status = 'delivered') AND delivered IS NULL)),
d AS (SELECT CAST(unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(order_id) AS open_orders, count(CASE WHEN promised < day THEN 1 END) AS overdue_orders
FROM d LEFT JOIN o ON placed <= day AND (delivered IS NULL OR delivered > day) GROUP BY day
