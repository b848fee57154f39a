WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)),
d AS (SELECT greatest(least(delay_days, 60.0), -30.0) AS x FROM m WHERE delay_days IS NOT NULL),
s AS (SELECT count(*)::DOUBLE AS n, stddev_samp(x) * pow(count(*)::DOUBLE, -0.2) AS h, min(x) AS lo, max(x) AS hi FROM d),
gx AS (SELECT point, lo + point * ((hi - lo) / 299.0) AS gx FROM (SELECT unnest(range(0, 300)) AS point), s)
SELECT point::INT AS point, gx AS x, sum(exp(-0.5 * ((gx - d.x) / h) * ((gx - d.x) / h))) / (max(n) * max(h) * sqrt(2 * pi())) AS density
FROM gx, d, s GROUP BY point, gx
