WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)), c AS (SELECT customer_id, upper(trim(customer_state)) AS st FROM customers), p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1), sr AS (SELECT st AS customer_state, coalesce(sum(p.v), 0)::DOUBLE AS gmv, count(*)::BIGINT AS orders, avg(delivery_days) AS mean_days
        FROM t JOIN c USING (customer_id) LEFT JOIN p USING (order_id) WHERE st IS NOT NULL GROUP BY st),
top AS (SELECT customer_state, gmv FROM sr ORDER BY gmv DESC, customer_state LIMIT 3)
SELECT (SELECT coalesce(sum(gmv), 0) FROM sr WHERE customer_state = 'PX') / (SELECT sum(gmv) FROM sr) AS focus_share,
       (SELECT sum(gmv) FROM top) / (SELECT sum(gmv) FROM sr) AS top3_share,
       (SELECT string_agg(customer_state, ', ' ORDER BY gmv DESC, customer_state) FROM top) AS top3_states
