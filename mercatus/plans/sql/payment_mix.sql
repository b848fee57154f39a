WITH o AS (SELECT DISTINCT order_id FROM market_orders),
pt AS (SELECT order_id, arg_min(payment_type, payment_sequential) FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
              sum(payment_value) AS v FROM order_payments GROUP BY 1),
t AS (SELECT pt.* FROM pt JOIN o USING (order_id) WHERE payment_type IS NOT NULL),
g AS (SELECT payment_type, count(*) AS orders, sum(v)::DOUBLE AS total_value, avg(v::DOUBLE) AS mean_value FROM t GROUP BY 1)
SELECT payment_type, orders::BIGINT AS orders, total_value, mean_value,
       100.0 * orders / sum(orders) OVER () AS order_share_pct,
       100.0 * total_value / sum(total_value) OVER () AS value_share_pct
FROM g
