SELECT DISTINCT 'month' AS dimension, strftime(order_purchase_timestamp, '%Y-%m') AS value FROM shop_orders
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
UNION
SELECT DISTINCT 'state', customer_state FROM buyers WHERE customer_state IS NOT NULL
ORDER BY 1, 2
