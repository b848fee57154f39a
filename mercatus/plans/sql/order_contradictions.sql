WITH o AS (SELECT DISTINCT * FROM market_orders),
i AS (SELECT order_id, sum(price + freight_value) AS cost
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1),
x AS (SELECT o.*, lower(trim(order_status)) AS s, i.order_id AS has_items, p.order_id AS has_payment,
             paid - cost AS gap
      FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_id, 'delivered_without_time' AS rule, NULL::DOUBLE AS amount_gap
FROM x WHERE s = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'canceled_but_delivered', NULL
FROM x WHERE s = 'canceled' AND order_delivered_customer_date IS NOT NULL
UNION ALL SELECT order_id, 'delivered_before_handover', NULL
FROM x WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL SELECT order_id, 'delivered_without_items', NULL FROM x WHERE s = 'delivered' AND has_items IS NULL
UNION ALL SELECT order_id, 'delivered_without_payment', NULL FROM x WHERE s = 'delivered' AND has_payment IS NULL
UNION ALL SELECT order_id, 'amount_mismatch', gap::DOUBLE FROM x WHERE abs(gap) >= 0.01
