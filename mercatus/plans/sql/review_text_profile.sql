WITH r AS (SELECT review_score,
                  nullif(trim(regexp_replace(review_comment_title, '[\r\n]+', ' ', 'g')), '') AS title,
                  nullif(trim(regexp_replace(review_comment_message, '[\r\n]+', ' ', 'g')), '') AS message
           FROM order_reviews)
SELECT review_score, count(*)::BIGINT AS reviews,
       avg(CASE WHEN title IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS title_share,
       avg(CASE WHEN message IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS message_share,
       avg(length(message))::DOUBLE AS mean_message_chars
FROM r GROUP BY review_score
