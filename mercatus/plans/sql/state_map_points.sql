WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)), c AS (SELECT customer_id, upper(trim(customer_state)) AS st FROM customers), p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
sc AS (SELECT st AS customer_state, coalesce(sum(p.v), 0)::DOUBLE AS gmv, count(*)::BIGINT AS orders,
              avg(CASE WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END) AS late_rate
       FROM t JOIN c USING (customer_id) LEFT JOIN p USING (order_id) WHERE st IS NOT NULL GROUP BY st)
SELECT sc.customer_state, gmv, orders, late_rate, coalesce(z.lat, 0.0) AS lat, coalesce(z.lon, 0.0) AS lon
FROM sc LEFT JOIN state_centroids z ON z.state = sc.customer_state
