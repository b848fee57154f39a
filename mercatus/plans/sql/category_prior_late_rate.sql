WITH o AS (SELECT DISTINCT * FROM market_orders),
d AS (SELECT order_id, customer_id, order_purchase_timestamp AS purchase_ts,
             date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0 AS estimated_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days
      FROM o WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM order_items),
fi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS LAST, product_id, seller_id) AS rn FROM i) WHERE rn = 1),
pay AS (SELECT order_id, sum(payment_value) AS payment_value, max(payment_installments) AS payment_installments FROM order_payments GROUP BY 1),
pr AS (SELECT p.*, coalesce(n.product_category_name_english, p.product_category_name) AS category
       FROM products p LEFT JOIN category_names n ON p.product_category_name = n.product_category_name),
base AS (SELECT d.order_id, d.purchase_ts, fi.seller_id, pr.category, fi.price::DOUBLE AS price,
                fi.freight_value::DOUBLE AS freight_value, pay.payment_value::DOUBLE AS payment_value,
                (CASE WHEN d.delay_days > 0 THEN 1 ELSE 0 END)::INT AS is_late, d.delay_days, d.estimated_days,
                pay.payment_installments, pr.product_weight_g, pr.product_length_cm, pr.product_height_cm,
                pr.product_width_cm, pr.product_photos_qty, s.seller_state, c.customer_state
         FROM d LEFT JOIN fi USING (order_id) LEFT JOIN pay USING (order_id)
              LEFT JOIN pr ON fi.product_id = pr.product_id
              LEFT JOIN sellers s ON fi.seller_id = s.seller_id
              LEFT JOIN customers c ON d.customer_id = c.customer_id)
SELECT order_id, coalesce(avg(is_late::DOUBLE) OVER (
         PARTITION BY coalesce(category, 'unknown') ORDER BY purchase_ts, order_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), (SELECT avg(is_late::DOUBLE) FROM base))
       AS category_late_rate
FROM base
