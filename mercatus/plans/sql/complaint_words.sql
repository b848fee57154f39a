WITH r AS (SELECT review_score < 3 AS bad, list_distinct(list_transform(
             regexp_extract_all(coalesce(review_comment_title, ''), '\p{L}[\p{L}\p{M}]*')
             || regexp_extract_all(coalesce(review_comment_message, ''), '\p{L}[\p{L}\p{M}]*'),
             lambda w: lower(w))) AS words
           FROM order_reviews WHERE review_score IN (1, 2, 4, 5)),
k AS (SELECT * FROM r WHERE len(words) > 0),
n AS (SELECT count_if(bad) AS b, count_if(NOT bad) AS g FROM k),
w AS (SELECT unnest(words) AS word, bad FROM k),
c AS (SELECT word, count_if(bad)::BIGINT AS bad_reviews, count_if(NOT bad)::BIGINT AS good_reviews FROM w GROUP BY 1)
SELECT c.*, ln((bad_reviews + 0.5) / (b - bad_reviews + 0.5)) - ln((good_reviews + 0.5) / (g - good_reviews + 0.5)) AS log_odds
FROM c, n
