WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)), rv AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS FIRST,
           review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST, review_id) AS rn FROM order_reviews),
pts AS (SELECT m.delay_days AS x, rv.review_score::DOUBLE AS y FROM m JOIN rv USING (order_id)
        WHERE rv.rn = 1 AND m.delay_days IS NOT NULL AND rv.review_score IS NOT NULL AND m.delay_days BETWEEN -20 AND 40)
SELECT CAST(-20 + (ceil((x + 20) / 5) - 1) * 5 AS INT) AS bin_lo, CAST(-20 + ceil((x + 20) / 5) * 5 AS INT) AS bin_hi,
       avg(y) AS mean_score, count(*)::BIGINT AS "rows", avg(x) AS mean_delay
FROM pts WHERE x > -20 GROUP BY ceil((x + 20) / 5)
