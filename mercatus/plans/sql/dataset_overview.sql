WITH o AS (SELECT DISTINCT * FROM market_orders),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1)
SELECT min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase,
       count(*)::BIGINT AS orders, coalesce(sum(p.v), 0)::DOUBLE AS gmv
FROM o LEFT JOIN p USING (order_id)
