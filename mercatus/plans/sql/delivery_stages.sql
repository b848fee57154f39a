WITH o AS (SELECT DISTINCT * FROM market_orders WHERE order_delivered_customer_date IS NOT NULL),
i AS (SELECT order_id, max(shipping_limit_date) AS lim FROM order_items GROUP BY 1),
d AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
             date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0 AS a,
             date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400000000.0 AS h,
             date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 86400000000.0 AS t,
             order_delivered_customer_date > order_estimated_delivery_date AS late,
             coalesce(order_delivered_carrier_date > lim, false) AS handed_late
      FROM o LEFT JOIN i USING (order_id))
SELECT order_month, count(*) AS orders, avg(a) AS approval_days, avg(h) AS handling_days, avg(t) AS transit_days,
       count_if(late)::BIGINT AS late, count_if(late AND handed_late)::BIGINT AS late_by_seller,
       100.0 * count_if(late AND handed_late) / nullif(count_if(late), 0) AS late_by_seller_pct
FROM d GROUP BY 1
