WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id))
SELECT count(*)::BIGINT AS "rows", avg(delivery_days) AS mean_days, quantile_cont(delivery_days, 0.5) AS median_days,
       avg(CASE WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END) AS late_rate,
       avg(CASE WHEN delay_days > 0 THEN delay_days END) AS mean_delay_when_late
FROM m WHERE delivery_days IS NOT NULL
