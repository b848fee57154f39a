WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)),
a AS (SELECT *, CASE WHEN delay_days > 0 THEN 100.0 ELSE 0.0 END AS lp FROM t WHERE delivery_days IS NOT NULL)
SELECT avg(lp) AS late_pct, avg(delivery_days) AS mean_days, avg(CASE WHEN delay_days > 0 THEN delay_days END) AS mean_delay_when_late,
       avg(lp) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2021-06-01') AS late_pct_recent,
       avg(lp) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2021-01-01' AND order_purchase_timestamp < TIMESTAMP '2021-06-01') AS late_pct_older,
       avg(lp) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2021-06-01')
         - avg(lp) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2021-01-01' AND order_purchase_timestamp < TIMESTAMP '2021-06-01') AS late_pct_change,
       avg(delivery_days) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2021-06-01')
         - avg(delivery_days) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2021-01-01' AND order_purchase_timestamp < TIMESTAMP '2021-06-01') AS mean_days_change
FROM a
