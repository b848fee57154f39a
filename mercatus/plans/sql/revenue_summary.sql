WITH o AS (SELECT DISTINCT * FROM market_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
ic AS (SELECT order_id, count(*) AS n FROM i GROUP BY 1),
ov AS (SELECT o.order_id, o.customer_id, p.v, coalesce(ic.n, 1) AS rows_
       FROM o LEFT JOIN p USING (order_id) LEFT JOIN ic USING (order_id))
SELECT sum(v)::DOUBLE AS gmv, count(*)::BIGINT AS orders, avg(v::DOUBLE) AS mean_order_value,
       quantile_cont(v::DOUBLE, 0.5) AS median_order_value,
       (SELECT count(DISTINCT c.customer_unique_id) FROM o JOIN customers c USING (customer_id))::BIGINT AS customers,
       (SELECT count(DISTINCT seller_id) FROM i WHERE order_id IN (SELECT order_id FROM o))::BIGINT AS sellers,
       sum(rows_)::DOUBLE / count(*) AS items_per_order
FROM ov
