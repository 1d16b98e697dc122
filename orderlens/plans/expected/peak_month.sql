WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
m AS (SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, sum(i.price + i.freight_value) AS revenue
      FROM d JOIN order_items i ON d.order_id = i.order_id GROUP BY 1)
SELECT month, CAST(revenue AS DECIMAL(28,2)) AS revenue FROM m
WHERE month IS NOT NULL AND revenue IS NOT NULL ORDER BY revenue DESC, month LIMIT 1
