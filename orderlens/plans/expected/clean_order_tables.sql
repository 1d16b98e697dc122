WITH s AS (SELECT *, lower(trim(order_status)) AS status FROM shop_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        coalesce(list_position(['created', 'approved', 'invoiced', 'processing', 'shipped', 'unavailable', 'canceled', 'delivered'], status), 0) DESC,
        order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST,
        order_purchase_timestamp DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST,
        status DESC NULLS LAST) AS place FROM s)
SELECT order_id, customer_id, status AS order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date
FROM r WHERE place = 1
