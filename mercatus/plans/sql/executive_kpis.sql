WITH o AS (SELECT DISTINCT * FROM market_orders),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
ov AS (SELECT o.*, p.v FROM o LEFT JOIN p USING (order_id))
SELECT sum(v)::DOUBLE AS gmv, count(*)::BIGINT AS orders, avg(v::DOUBLE) AS mean_order_value,
       100.0 * count(*) FILTER (WHERE lower(trim(order_status)) = 'delivered'
                                  AND NOT coalesce(order_delivered_customer_date > order_estimated_delivery_date, false))
             / nullif(count(*) FILTER (WHERE lower(trim(order_status)) = 'delivered'), 0) AS on_time_pct
FROM ov
