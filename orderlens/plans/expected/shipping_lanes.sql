WITH d AS (SELECT row_number() OVER () AS id, o.*, b.customer_state AS buyer_state
           FROM (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered') o LEFT JOIN buyers b ON o.customer_id = b.customer_id),
r AS (SELECT d.*, s.seller_state, i.price, i.freight_value, i.price IS NOT NULL AND i.freight_value IS NOT NULL AS priced
      FROM d JOIN order_items i ON d.order_id = i.order_id LEFT JOIN sellers s ON i.seller_id = s.seller_id),
i AS (SELECT seller_state, buyer_state, count(*) AS items, count(DISTINCT order_id) AS orders,
             sum(price) FILTER (WHERE priced) AS price, sum(freight_value) FILTER (WHERE priced) AS freight FROM r GROUP BY 1, 2),
o AS (SELECT seller_state, buyer_state, avg((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS days,
             100 * avg(CAST(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS INT)) AS late
      FROM (SELECT DISTINCT id, seller_state, buyer_state, order_delivered_customer_date, order_purchase_timestamp, order_estimated_delivery_date FROM r)
      GROUP BY 1, 2)
SELECT i.seller_state, i.buyer_state, CAST(items AS BIGINT) AS items, orders,
       CASE WHEN price <> 0 THEN 100 * CAST(freight AS DOUBLE) / CAST(price AS DOUBLE) END AS freight_pct,
       days AS avg_delivery_days, late AS late_pct
FROM i JOIN o ON i.seller_state IS NOT DISTINCT FROM o.seller_state AND i.buyer_state IS NOT DISTINCT FROM o.buyer_state
