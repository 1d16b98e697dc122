WITH o AS (SELECT customer_unique_id AS person, order_id, CAST(min(order_purchase_timestamp) AS DATE) AS day
      FROM shop_orders JOIN buyers USING (customer_id)
      WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY person, order_id),
n AS (SELECT person, day, row_number() OVER w AS k, lead(day) OVER w AS again FROM o WINDOW w AS (PARTITION BY person ORDER BY day)),
p AS (SELECT again IS NOT NULL AS back, date_diff('day', day, coalesce(again, (SELECT max(day) FROM o))) AS days FROM n WHERE k = 1),
r AS (SELECT days, count(*) AS returned FROM p WHERE back GROUP BY days),
a AS (SELECT r.days, any_value(returned) AS returned, count(*) AS at_risk FROM r JOIN p ON p.days >= r.days GROUP BY r.days)
SELECT CAST(days AS INT) AS days, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share FROM a
