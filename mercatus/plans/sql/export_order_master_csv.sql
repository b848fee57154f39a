WITH o AS (SELECT DISTINCT * FROM market_orders),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
r AS (SELECT order_id, review_comment_message FROM order_reviews
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
        review_answer_timestamp DESC NULLS FIRST, review_creation_date DESC NULLS LAST,
        review_score DESC NULLS LAST, review_id NULLS LAST) = 1)
SELECT o.order_id, i.order_item_id, o.order_approved_at,
       date_trunc('month', o.order_purchase_timestamp)::DATE AS order_month,
       strftime(o.order_purchase_timestamp, '%Y') || 'Q' || quarter(o.order_purchase_timestamp) AS order_quarter,
       nullif(c.customer_zip_code_prefix, '') AS customer_zip_code_prefix,
       nullif(r.review_comment_message, '') AS review_comment_message,
       p.v::DOUBLE AS payment_value,
       (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0 AS delay_days
FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)
LEFT JOIN customers c USING (customer_id)
