WITH i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
p AS (SELECT order_id, sum(payment_value)::DOUBLE AS v FROM order_payments GROUP BY 1),
n AS (SELECT order_id, count(*) AS k FROM i GROUP BY 1)
SELECT i.order_id, i.order_item_id, p.v AS order_value,
       CASE WHEN i.order_item_id > 0 THEN p.v / i.order_item_id ELSE p.v END AS revenue_per_item,
       p.v / n.k AS revenue_per_count
FROM i LEFT JOIN p USING (order_id) JOIN n USING (order_id)
