WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)), mo AS (SELECT order_month, count(*)::BIGINT AS orders, count(*) FILTER (WHERE NOT delay_days > 0)::BIGINT AS on_time,
              count(*) FILTER (WHERE delay_days > 0)::BIGINT AS late
       FROM t WHERE delivery_days IS NOT NULL
         AND order_purchase_timestamp BETWEEN TIMESTAMP '2019-06-01 00:00:00' AND TIMESTAMP '2021-08-31 00:00:00'
       GROUP BY order_month),
mp AS (SELECT *, 100.0 * on_time / orders AS on_time_pct FROM mo)
SELECT order_month, orders, on_time, late, on_time_pct, on_time_pct < 90 AS below_target FROM mp
