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
wc AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
       FROM s a JOIN s b ON a.is_late = 1 AND b.is_late = 0),
wb AS (SELECT sum(CASE WHEN a.baseline > b.baseline THEN 1.0 WHEN a.baseline = b.baseline THEN 0.5 ELSE 0.0 END) AS w
       FROM s a JOIN s b ON a.is_late = 1 AND b.is_late = 0),
aucs AS (SELECT (SELECT w FROM wc) / (p * n) AS cand, (SELECT w FROM wb) / (p * n) AS base FROM k WHERE p > 0 AND n > 0)
SELECT 'candidate' AS model, cand AS auc, 100.0 * (cand - base) / nullif(base, 0) AS gain_pct FROM aucs
UNION ALL SELECT 'baseline', base, 0.0 FROM aucs
