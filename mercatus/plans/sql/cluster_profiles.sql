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
med AS (SELECT median(recency) AS mr, median(monetary) AS mm FROM rfm),
cl AS (SELECT rfm.*, (2 * (recency > mr)::INT + (monetary > mm)::INT)::INT AS cluster FROM rfm, med)
SELECT cluster, count(*)::BIGINT AS customers, avg(recency) AS mean_recency,
       avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
FROM cl GROUP BY cluster
