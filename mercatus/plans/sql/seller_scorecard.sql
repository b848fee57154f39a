WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT order_id,
             date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days
      FROM o),
i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT order_id, review_score,
             row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS FIRST,
                                review_creation_date DESC NULLS LAST, review_score DESC NULLS LAST, review_id ASC) AS rn
      FROM order_reviews),
po AS (SELECT order_id, seller_id, sum(price) AS revenue FROM i GROUP BY order_id, seller_id),
j AS (SELECT po.seller_id, po.revenue, t.delivery_days, t.delay_days, r.review_score
      FROM po JOIN t ON t.order_id = po.order_id
      LEFT JOIN r ON r.order_id = po.order_id AND r.rn = 1),
g AS (SELECT seller_id, sum(revenue)::DOUBLE AS revenue, count(*)::BIGINT AS orders,
             count(delivery_days)::BIGINT AS delivered_orders,
             avg(CASE WHEN delivery_days IS NULL THEN NULL WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_rate,
             avg(review_score)::DOUBLE AS mean_review_score
      FROM j GROUP BY seller_id)
SELECT g.seller_id, upper(trim(s.seller_state)) AS seller_state, g.revenue, g.orders, g.delivered_orders,
       g.late_rate, g.mean_review_score
FROM g LEFT JOIN sellers s USING (seller_id)
