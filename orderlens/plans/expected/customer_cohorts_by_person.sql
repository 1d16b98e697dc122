SELECT b.customer_unique_id, min(strftime(o.order_purchase_timestamp, '%Y-%m')) AS cohort_month
FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
WHERE o.order_status = 'delivered' GROUP BY b.customer_unique_id
