WITH r AS (SELECT row_number() OVER () AS id, review_score <= 2 AS poor,
                  coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, '') AS text
           FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score <= 2 OR review_score >= 4)),
a AS (SELECT DISTINCT id, poor, unnest(regexp_split_to_array(nfc_normalize(lower(text)), '[^\p{L}\p{M}]+')) AS word FROM r),
w AS (SELECT * FROM a WHERE word <> ''),
t AS (SELECT count(DISTINCT id) FILTER (WHERE poor) AS p, count(DISTINCT id) FILTER (WHERE NOT poor) AS g FROM w),
c AS (SELECT word, count(*) FILTER (WHERE poor) AS poor_reviews, count(*) FILTER (WHERE NOT poor) AS good_reviews FROM w GROUP BY word),
s AS (SELECT c.*, CASE WHEN p > 0 THEN 100 * poor_reviews / p ELSE 0 END AS poor_pct,
             CASE WHEN g > 0 THEN 100 * good_reviews / g ELSE 0 END AS good_pct FROM c, t)
SELECT word, poor_reviews, good_reviews, poor_pct, good_pct, poor_pct - good_pct AS difference FROM s
