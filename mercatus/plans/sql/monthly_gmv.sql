WITH o AS (SELECT DISTINCT * FROM market_orders),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
ov AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month, p.v
       FROM o LEFT JOIN p USING (order_id)),
m AS (SELECT order_month, coalesce(sum(v), 0)::DOUBLE AS gmv, count(*)::BIGINT AS orders
      FROM ov WHERE order_month BETWEEN DATE '2019-06-01' AND DATE '2021-08-01' GROUP BY 1)
SELECT order_month, gmv, orders,
       avg(gmv) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_mean_3
FROM m
