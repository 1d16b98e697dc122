WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS sold FROM shop_orders GROUP BY order_id),
s AS (SELECT product_id, sold, min(price) AS price FROM order_items JOIN o USING (order_id)
      WHERE price IS NOT NULL AND sold IS NOT NULL GROUP BY product_id, sold),
p AS (SELECT *, lag(sold) OVER w AS previous_at, lag(price) OVER w AS previous_price FROM s WINDOW w AS (PARTITION BY product_id ORDER BY sold))
SELECT product_id, sold AS changed_at, previous_at, previous_price, price,
       CASE WHEN previous_price <> 0 THEN 100 * CAST(price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) END AS change_pct
FROM p WHERE price <> previous_price
