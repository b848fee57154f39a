WITH o AS (SELECT DISTINCT * FROM market_orders),
t AS (SELECT *, date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
             date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0 AS delay_days,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month FROM o),
i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
m AS (SELECT t.* FROM t LEFT JOIN i USING (order_id)),
g AS (SELECT CASE WHEN x <= 0 THEN 'on_time' ELSE 'late' END AS grp, x
      FROM (SELECT greatest(least(delay_days, 60.0), -30.0) AS x FROM m WHERE delay_days IS NOT NULL)),
r AS (SELECT grp, min(x) AS lo, max(x) AS hi, count(*) AS n,
             CASE WHEN min(x) = max(x) THEN 1 WHEN grp = 'on_time' THEN 80 ELSE 40 END AS k FROM g GROUP BY grp),
b AS (SELECT g.grp, CAST(CASE WHEN k = 1 THEN 0 ELSE least(floor((x - lo) / (hi - lo) * k), k - 1) END AS INT) AS bin
      FROM g JOIN r USING (grp)),
cnt AS (SELECT grp, bin, count(*) AS n_rows FROM b GROUP BY grp, bin),
grid AS (SELECT grp, lo, hi, n, k, unnest(range(0, k)) AS bin FROM r)
SELECT grid.grp, grid.bin::INT AS bin, lo + grid.bin * ((hi - lo) / k) AS bin_lo,
       CASE WHEN grid.bin = k - 1 THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / k) END AS bin_hi,
       coalesce(n_rows, 0)::BIGINT AS "rows", coalesce(n_rows, 0) / nullif(n * ((hi - lo) / k), 0) AS density
FROM grid LEFT JOIN cnt ON grid.grp = cnt.grp AND grid.bin = cnt.bin
