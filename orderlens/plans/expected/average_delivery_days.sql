WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered')
SELECT CASE WHEN count(days) > 0 THEN CAST((sign(sum(days) * 10) * ((2 * abs(sum(days) * 10) + (count(days))) // (2 * (count(days))))) AS DOUBLE) / 10 END AS avg_delivery_days FROM (SELECT CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS days FROM d)
