WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
days AS (SELECT i AS weekday_index, dayname(DATE '2024-01-01' + CAST(i AS INTEGER)) AS weekday FROM range(7) t(i)),
c AS (SELECT isodow(order_purchase_timestamp) - 1 AS wi, count(*) AS n FROM d
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT CAST(days.weekday_index AS INTEGER) AS weekday_index, days.weekday, CAST(coalesce(c.n, 0) AS BIGINT) AS orders
FROM days LEFT JOIN c ON days.weekday_index = c.wi ORDER BY 1
