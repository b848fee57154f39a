WITH o AS (SELECT DISTINCT * FROM market_orders WHERE lower(trim(order_status)) = 'delivered'),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
x AS (SELECT customer_unique_id AS who, date_trunc('month', order_purchase_timestamp)::DATE AS m, coalesce(v, 0) AS v
      FROM o JOIN customers USING (customer_id) LEFT JOIN p USING (order_id)),
f AS (SELECT who, min(m) AS c FROM x GROUP BY 1),
n AS (SELECT c, count(*) AS size FROM f GROUP BY 1)
SELECT c AS cohort_month, date_diff('month', c, m)::INT AS months_since, any_value(size) AS cohort_size,
       count(DISTINCT who) AS active, 100.0 * count(DISTINCT who) / any_value(size) AS retention_pct,
       sum(v)::DOUBLE AS revenue
FROM x JOIN f USING (who) JOIN n USING (c) GROUP BY c, m
