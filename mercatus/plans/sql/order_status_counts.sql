WITH o AS (SELECT DISTINCT * FROM market_orders),
c AS (SELECT lower(trim(order_status)) AS order_status, count(*) AS orders FROM o GROUP BY 1)
SELECT order_status, orders::BIGINT AS orders, 100.0 * orders / sum(orders) OVER () AS pct FROM c
