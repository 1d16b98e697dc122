WITH r AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM order_reviews),
j AS (SELECT review_score, strftime(review_creation_date, '%Y-%m') AS month,
             epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS us FROM r),
g AS (SELECT review_score, month, count(*) AS n, count(us) AS c, CAST(sum(us) AS HUGEINT) AS s FROM j GROUP BY review_score, month)
SELECT review_score, month, CAST(n AS BIGINT) AS reviews, CAST(c AS BIGINT) AS answered,
       CASE WHEN c > 0 THEN CAST((sign(s * 10) * ((2 * abs(s * 10) + (CAST(c AS HUGEINT) * 3600000000)) // (2 * (CAST(c AS HUGEINT) * 3600000000)))) AS DOUBLE) / 10 END AS avg_response_hours
FROM g ORDER BY review_score NULLS FIRST, month NULLS FIRST
