SELECT customer_id, min(strftime(order_purchase_timestamp, '%Y-%m')) AS cohort_month
FROM shop_orders WHERE order_status = 'delivered' AND customer_id IS NOT NULL GROUP BY customer_id
