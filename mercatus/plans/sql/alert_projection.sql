WITH o AS (SELECT DISTINCT * FROM market_orders),
d AS (SELECT order_id, order_purchase_timestamp, order_estimated_delivery_date,
             date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0 AS estimated_days,
             (CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END)::INT AS is_late
      FROM o WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT DISTINCT * FROM order_items),
fi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS LAST, product_id, seller_id) AS rn FROM i) WHERE rn = 1),
cents AS (SELECT d.*, fi.order_id AS item_order, fi.price, fi.freight_value,
                 (fi.freight_value * 100)::BIGINT AS f, ((fi.price + fi.freight_value) * 100)::BIGINT AS t,
                 date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) AS m
          FROM d LEFT JOIN fi USING (order_id)),
s AS (SELECT order_id, is_late, estimated_days, price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
             coalesce((200 * f + t) // nullif(2 * t, 0) / 100.0, 0.0)::DOUBLE AS score,
             least(sign(m) * ((abs(m) * 200 + 5184000000000) // 10368000000000) / 100.0, 1.0)::DOUBLE AS baseline
      FROM cents),
c AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND is_late = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND is_late = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND is_late = 0) AS tn, count(*) FILTER (WHERE score < 0.5 AND is_late = 1) AS fn FROM s)
SELECT (tp + fp)::DOUBLE / nullif(tp + fp + tn + fn, 0) AS flagged_share,
       tp::DOUBLE / nullif(tp + fn, 0) AS recall, tp::DOUBLE / nullif(tp + fp, 0) AS precision,
       fp::DOUBLE / nullif(tp + fp, 0) AS false_alarm_share, (tp + fp + tn + fn) / 20.0 AS orders_per_month,
       (tp + fp) / 20.0 AS alerts_per_month, tp / 20.0 AS true_alerts_per_month FROM c
