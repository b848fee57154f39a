-- partial: column_list, type_list
SELECT 'market_orders' AS table_name, count(*)::BIGINT AS "rows", 8 AS n_columns FROM market_orders
UNION ALL SELECT 'order_items', count(*), 7 FROM order_items
UNION ALL SELECT 'order_payments', count(*), 5 FROM order_payments
UNION ALL SELECT 'order_reviews', count(*), 7 FROM order_reviews
UNION ALL SELECT 'customers', count(*), 5 FROM customers
UNION ALL SELECT 'sellers', count(*), 4 FROM sellers
UNION ALL SELECT 'products', count(*), 9 FROM products
UNION ALL SELECT 'geolocation', count(*), 5 FROM geolocation
UNION ALL SELECT 'category_names', count(*), 2 FROM category_names
