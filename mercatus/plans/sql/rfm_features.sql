WITH o AS (SELECT DISTINCT * FROM market_orders),
d AS (SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
      FROM o JOIN customers c USING (customer_id)
      WHERE lower(trim(o.order_status)) = 'delivered'),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
per AS (SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
               count(DISTINCT d.order_id) AS frequency, sum(coalesce(p.v, 0)) AS monetary
        FROM d LEFT JOIN p USING (order_id) GROUP BY 1),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS s FROM per),
rfm AS (SELECT customer_unique_id,
               (date_diff('microsecond', last_purchase, s) // 86400000000)::BIGINT AS recency,
               frequency::BIGINT AS frequency, coalesce(monetary, 0)::DOUBLE AS monetary
        FROM per, snap),
f AS (SELECT customer_unique_id, recency::DOUBLE AS r, frequency::DOUBLE AS f, ln(1 + monetary) AS m FROM rfm),
st AS (SELECT avg(r) AS rm, stddev_pop(r) AS rs, avg(f) AS fm, stddev_pop(f) AS fs, avg(m) AS mm, stddev_pop(m) AS ms FROM f)
SELECT customer_unique_id,
       CASE WHEN rs > 0 THEN (r - rm) / rs ELSE 0.0 END AS r_z,
       CASE WHEN fs > 0 THEN (f - fm) / fs ELSE 0.0 END AS f_z,
       CASE WHEN ms > 0 THEN (m - mm) / ms ELSE 0.0 END AS m_z
FROM f, st
