WITH o AS (SELECT DISTINCT * FROM market_orders)
SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month,
       year(order_purchase_timestamp)::VARCHAR || 'Q' || quarter(order_purchase_timestamp)::VARCHAR AS order_quarter,
       year(order_purchase_timestamp)::INT AS order_year, (isodow(order_purchase_timestamp) - 1)::INT AS order_dayofweek
FROM o
