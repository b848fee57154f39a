WITH o AS (SELECT DISTINCT * FROM market_orders),
x AS (SELECT customer_unique_id AS who, o.* FROM o JOIN customers USING (customer_id)),
f AS (SELECT who, order_delivered_customer_date AS d, order_delivered_customer_date + INTERVAL 4320 HOUR AS e,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay
      FROM x WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY who ORDER BY order_purchase_timestamp, order_id) = 1),
j AS (SELECT CASE WHEN delay <= 0 THEN 'on_time' WHEN delay <= 14 THEN 'late' ELSE 'severe' END AS delay_group,
             EXISTS (SELECT 1 FROM x WHERE x.who = f.who AND order_purchase_timestamp > d AND order_purchase_timestamp <= e) AS back
      FROM f WHERE e <= (SELECT max(order_purchase_timestamp) FROM o)),
g AS (SELECT delay_group, count(*) AS persons, count_if(back)::BIGINT AS returned,
             100.0 * count_if(back) / count(*) AS return_pct FROM j GROUP BY 1)
SELECT *, return_pct - (SELECT return_pct FROM g WHERE delay_group = 'on_time') AS gap FROM g
