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
cl AS (SELECT rfm.*, (2 * (recency > mr)::INT + (monetary > mm)::INT)::INT AS cluster FROM rfm, med),
prof AS (SELECT cluster, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
                avg(monetary) AS mean_monetary FROM cl GROUP BY cluster),
rk AS (SELECT cluster, mean_monetary,
              rank() OVER (ORDER BY mean_recency ASC) + (count(*) OVER (PARTITION BY mean_recency) - 1) / 2.0
            + rank() OVER (ORDER BY mean_frequency DESC) + (count(*) OVER (PARTITION BY mean_frequency) - 1) / 2.0
            + rank() OVER (ORDER BY mean_monetary DESC) + (count(*) OVER (PARTITION BY mean_monetary) - 1) / 2.0 AS rank_sum
       FROM prof),
lab AS (SELECT cluster, (row_number() OVER (ORDER BY rank_sum, mean_monetary DESC, cluster))::INT AS label_order FROM rk),
seg AS (SELECT cl.*, lab.label_order,
               ['Champions', 'Loyal Customers', 'At Risk', 'Lost / Dormant'][lab.label_order] AS segment
        FROM cl JOIN lab USING (cluster)),
ch AS (SELECT * FROM seg WHERE segment = 'Champions'),
sz AS (SELECT count(*)::BIGINT AS segment_size, avg(monetary) AS segment_mean_monetary,
              avg(recency) AS segment_mean_recency FROM ch),
firstn AS (SELECT *, (row_number() OVER (ORDER BY customer_unique_id))::INT AS position FROM ch)
SELECT position, substr(customer_unique_id, 1, 16) AS short_id, recency, frequency, monetary,
       segment_size, segment_mean_monetary, segment_mean_recency
FROM firstn, sz WHERE position <= 20
