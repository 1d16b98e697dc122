WITH o AS (SELECT order_id, bool_or(order_status = 'delivered') AS delivered, bool_or(order_status = 'canceled') AS canceled,
                  min(order_delivered_carrier_date) AS handover FROM shop_orders GROUP BY order_id),
i AS (SELECT seller_id, count(DISTINCT o.order_id) AS orders, count(DISTINCT o.order_id) FILTER (delivered) AS delivered_orders,
             count(DISTINCT o.order_id) FILTER (canceled) AS canceled_orders,
             CAST(coalesce(sum(price) FILTER (delivered), 0) AS DECIMAL(28,2)) AS revenue,
             100.0 * count(*) FILTER (handover > shipping_limit_date) / nullif(count(handover), 0) AS late_handover_pct
      FROM order_items LEFT JOIN o USING (order_id) GROUP BY seller_id),
r AS (SELECT seller_id, avg(review_score) AS avg_review_score
      FROM (SELECT DISTINCT seller_id, order_id FROM order_items WHERE order_id IN (SELECT order_id FROM o)) JOIN order_reviews USING (order_id) GROUP BY seller_id)
SELECT seller_id, orders, delivered_orders, canceled_orders, revenue, CAST(late_handover_pct AS DOUBLE) AS late_handover_pct, avg_review_score
FROM i LEFT JOIN r USING (seller_id)
