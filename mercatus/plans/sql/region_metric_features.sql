-- partial: geometry
WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)), c AS (SELECT customer_id, upper(trim(customer_state)) AS st FROM customers), p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1), sr AS (SELECT st AS customer_state, coalesce(sum(p.v), 0)::DOUBLE AS gmv, count(*)::BIGINT AS orders, avg(delivery_days) AS mean_days
        FROM t JOIN c USING (customer_id) LEFT JOIN p USING (order_id) WHERE st IS NOT NULL GROUP BY st), sl AS (SELECT st AS customer_state, avg(CASE WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END) AS late_rate, count(*)::BIGINT AS orders,
               avg(delay_days) AS mean_delay
        FROM t JOIN c USING (customer_id) WHERE delivery_days IS NOT NULL AND st IS NOT NULL GROUP BY st),
f AS (SELECT unnest(features) AS f FROM region_shapes),
r AS (SELECT f.properties.sigla AS code, coalesce(f.properties.name, '') AS name FROM f)
SELECT r.code, r.name, coalesce(format('{:,.2f}', sr.gmv), 'N/A') AS gmv_text,
       coalesce(format('{:,}', sr.orders), 'N/A') AS orders_text,
       coalesce(format('{:.1f}', 100.0 * sl.late_rate) || '%', 'N/A') AS late_pct_text
FROM r LEFT JOIN sr ON sr.customer_state = r.code LEFT JOIN sl ON sl.customer_state = r.code
