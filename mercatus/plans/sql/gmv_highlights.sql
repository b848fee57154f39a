WITH o AS (SELECT DISTINCT * FROM market_orders),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
ov AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month, p.v
       FROM o LEFT JOIN p USING (order_id)),
m AS (SELECT order_month, coalesce(sum(v), 0)::DOUBLE AS gmv
      FROM ov WHERE order_month BETWEEN DATE '2019-06-01' AND DATE '2021-08-01' GROUP BY 1)
SELECT 100.0 * ((SELECT gmv FROM m ORDER BY order_month DESC LIMIT 1) - (SELECT gmv FROM m ORDER BY order_month LIMIT 1))
             / nullif((SELECT gmv FROM m ORDER BY order_month LIMIT 1), 0) AS growth_pct,
       (SELECT order_month FROM m ORDER BY gmv DESC, order_month LIMIT 1) AS peak_month,
       (SELECT max(gmv) FROM m) AS peak_gmv,
       100.0 * (SELECT sum(gmv) FROM m WHERE year(order_month) = 2020 AND month(order_month) >= 10)
             / (SELECT sum(gmv) FROM m WHERE year(order_month) = 2020) AS q4_share_pct,
       (SELECT gmv FROM m WHERE order_month = DATE '2020-11-01') AS gmv_2020_11,
       (SELECT gmv FROM m WHERE order_month = DATE '2021-01-01') AS gmv_2021_01
