WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)), c AS (SELECT customer_id, upper(trim(customer_state)) AS st FROM customers),
s AS (SELECT st, avg(delivery_days) AS d, avg(CASE WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END) AS lr
      FROM t JOIN c USING (customer_id) WHERE delivery_days IS NOT NULL AND st IS NOT NULL GROUP BY st),
f AS (SELECT st, d FROM s ORDER BY d, st LIMIT 1),
w AS (SELECT st, d FROM s ORDER BY d DESC, st LIMIT 1)
SELECT f.st AS fastest_state, f.d AS fastest_days, w.st AS slowest_state, w.d AS slowest_days, w.d / f.d AS ratio,
       coalesce((SELECT string_agg(st, ', ' ORDER BY st) FROM s WHERE lr > 0.10), '') AS late_states
FROM f, w
