WITH o AS (SELECT DISTINCT * FROM market_orders), i AS (SELECT DISTINCT order_id, order_item_id FROM order_items),
p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY 1),
m AS (SELECT o.*, i.order_item_id, p.v FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)),
c AS (SELECT count(*) AS n, count(order_delivered_customer_date) AS dd, count(order_estimated_delivery_date) AS ed,
             count(CASE WHEN order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL THEN 1 END) AS dl,
             count(order_purchase_timestamp) AS cal, count(v) AS rv FROM m)
SELECT 'delivery_days' AS column_name, dd::BIGINT AS non_null, 100.0 * dd / n AS pct FROM c
UNION ALL SELECT 'estimated_days', ed, 100.0 * ed / n FROM c
UNION ALL SELECT 'delay_days', dl, 100.0 * dl / n FROM c
UNION ALL SELECT 'is_late', n, 100.0 FROM c
UNION ALL SELECT 'order_month', cal, 100.0 * cal / n FROM c
UNION ALL SELECT 'order_quarter', cal, 100.0 * cal / n FROM c
UNION ALL SELECT 'order_year', cal, 100.0 * cal / n FROM c
UNION ALL SELECT 'order_dayofweek', cal, 100.0 * cal / n FROM c
UNION ALL SELECT 'revenue_per_item', rv, 100.0 * rv / n FROM c
