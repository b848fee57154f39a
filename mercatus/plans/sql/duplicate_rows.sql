SELECT 'market_orders' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders)))::BIGINT AS duplicates FROM market_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)))::BIGINT AS duplicates FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)))::BIGINT AS duplicates FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)))::BIGINT AS duplicates FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)))::BIGINT AS duplicates FROM customers
UNION ALL
SELECT 'sellers' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)))::BIGINT AS duplicates FROM sellers
UNION ALL
SELECT 'products' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)))::BIGINT AS duplicates FROM products
UNION ALL
SELECT 'geolocation' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)))::BIGINT AS duplicates FROM geolocation
UNION ALL
SELECT 'category_names' AS table_name, count(*)::BIGINT AS "rows", (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)))::BIGINT AS duplicates FROM category_names
