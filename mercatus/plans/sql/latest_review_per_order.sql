WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS FIRST,
                                        review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST, review_id ASC) AS rn
           FROM order_reviews)
SELECT order_id, review_id, review_score, coalesce(review_comment_title, '') AS review_comment_title,
       coalesce(review_comment_message, '') AS review_comment_message, review_creation_date, review_answer_timestamp
FROM r WHERE rn = 1
