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
k AS (SELECT count(*) FILTER (WHERE is_late = 1)::DOUBLE AS p, count(*) FILTER (WHERE is_late = 0)::DOUBLE AS n FROM s),
th AS (SELECT DISTINCT score AS threshold FROM s),
pts AS (SELECT th.threshold, count(*) FILTER (WHERE s.is_late = 0) AS fp, count(*) FILTER (WHERE s.is_late = 1) AS tp
        FROM th JOIN s ON s.score >= th.threshold GROUP BY th.threshold)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT threshold, CASE WHEN n > 0 THEN fp / n END AS fpr, CASE WHEN p > 0 THEN tp / p END AS tpr FROM pts, k
