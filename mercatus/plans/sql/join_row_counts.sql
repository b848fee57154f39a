WITH o AS (SELECT DISTINCT * FROM market_orders), i AS (SELECT DISTINCT * FROM order_items),
s1 AS (SELECT o.order_id, o.customer_id FROM o LEFT JOIN customers c USING (customer_id)),
s2 AS (SELECT s1.order_id, i.product_id, i.seller_id FROM s1 LEFT JOIN i USING (order_id)),
s3 AS (SELECT s2.* FROM s2 LEFT JOIN products p USING (product_id)),
s4 AS (SELECT s3.* FROM s3 LEFT JOIN sellers s USING (seller_id)),
s5 AS (SELECT s4.* FROM s4 LEFT JOIN (SELECT DISTINCT order_id FROM order_payments) p USING (order_id)),
s6 AS (SELECT s5.* FROM s5 LEFT JOIN (SELECT DISTINCT order_id FROM order_reviews) r USING (order_id))
SELECT 1 AS step, 'customers' AS step_name, count(*)::BIGINT AS rows_after FROM s1
UNION ALL SELECT 2, 'order_items', count(*) FROM s2
UNION ALL SELECT 3, 'products', count(*) FROM s3
UNION ALL SELECT 4, 'sellers', count(*) FROM s4
UNION ALL SELECT 5, 'payments', count(*) FROM s5
UNION ALL SELECT 6, 'reviews', count(*) FROM s6
