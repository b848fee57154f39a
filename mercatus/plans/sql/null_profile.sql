SELECT 'market_orders' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(order_id) AS n0, count(*) - count(customer_id) AS n1, count(*) - count(order_status) AS n2, count(*) - count(order_purchase_timestamp) AS n3, count(*) - count(order_approved_at) AS n4, count(*) - count(order_delivered_carrier_date) AS n5, count(*) - count(order_delivered_customer_date) AS n6, count(*) - count(order_estimated_delivery_date) AS n7 FROM market_orders) s, (VALUES ('order_id', n0), ('customer_id', n1), ('order_status', n2), ('order_purchase_timestamp', n3), ('order_approved_at', n4), ('order_delivered_carrier_date', n5), ('order_delivered_customer_date', n6), ('order_estimated_delivery_date', n7)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'order_id' THEN n0 WHEN 'customer_id' THEN n1 WHEN 'order_status' THEN n2 WHEN 'order_purchase_timestamp' THEN n3 WHEN 'order_approved_at' THEN n4 WHEN 'order_delivered_carrier_date' THEN n5 WHEN 'order_delivered_customer_date' THEN n6 WHEN 'order_estimated_delivery_date' THEN n7 END AS null_count) v
WHERE v.null_count > 0
UNION ALL
SELECT 'order_items' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(order_id) AS n0, count(*) - count(order_item_id) AS n1, count(*) - count(product_id) AS n2, count(*) - count(seller_id) AS n3, count(*) - count(shipping_limit_date) AS n4, count(*) - count(price) AS n5, count(*) - count(freight_value) AS n6 FROM order_items) s, (VALUES ('order_id', n0), ('order_item_id', n1), ('product_id', n2), ('seller_id', n3), ('shipping_limit_date', n4), ('price', n5), ('freight_value', n6)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'order_id' THEN n0 WHEN 'order_item_id' THEN n1 WHEN 'product_id' THEN n2 WHEN 'seller_id' THEN n3 WHEN 'shipping_limit_date' THEN n4 WHEN 'price' THEN n5 WHEN 'freight_value' THEN n6 END AS null_count) v
WHERE v.null_count > 0
UNION ALL
SELECT 'order_payments' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(order_id) AS n0, count(*) - count(payment_sequential) AS n1, count(*) - count(payment_type) AS n2, count(*) - count(payment_installments) AS n3, count(*) - count(payment_value) AS n4 FROM order_payments) s, (VALUES ('order_id', n0), ('payment_sequential', n1), ('payment_type', n2), ('payment_installments', n3), ('payment_value', n4)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'order_id' THEN n0 WHEN 'payment_sequential' THEN n1 WHEN 'payment_type' THEN n2 WHEN 'payment_installments' THEN n3 WHEN 'payment_value' THEN n4 END AS null_count) v
WHERE v.null_count > 0
UNION ALL
SELECT 'order_reviews' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(review_id) AS n0, count(*) - count(order_id) AS n1, count(*) - count(review_score) AS n2, count(*) - count(review_comment_title) AS n3, count(*) - count(review_comment_message) AS n4, count(*) - count(review_creation_date) AS n5, count(*) - count(review_answer_timestamp) AS n6 FROM order_reviews) s, (VALUES ('review_id', n0), ('order_id', n1), ('review_score', n2), ('review_comment_title', n3), ('review_comment_message', n4), ('review_creation_date', n5), ('review_answer_timestamp', n6)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'review_id' THEN n0 WHEN 'order_id' THEN n1 WHEN 'review_score' THEN n2 WHEN 'review_comment_title' THEN n3 WHEN 'review_comment_message' THEN n4 WHEN 'review_creation_date' THEN n5 WHEN 'review_answer_timestamp' THEN n6 END AS null_count) v
WHERE v.null_count > 0
UNION ALL
SELECT 'customers' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(customer_id) AS n0, count(*) - count(customer_unique_id) AS n1, count(*) - count(customer_zip_code_prefix) AS n2, count(*) - count(customer_city) AS n3, count(*) - count(customer_state) AS n4 FROM customers) s, (VALUES ('customer_id', n0), ('customer_unique_id', n1), ('customer_zip_code_prefix', n2), ('customer_city', n3), ('customer_state', n4)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'customer_id' THEN n0 WHEN 'customer_unique_id' THEN n1 WHEN 'customer_zip_code_prefix' THEN n2 WHEN 'customer_city' THEN n3 WHEN 'customer_state' THEN n4 END AS null_count) v
WHERE v.null_count > 0
UNION ALL
SELECT 'sellers' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(seller_id) AS n0, count(*) - count(seller_zip_code_prefix) AS n1, count(*) - count(seller_city) AS n2, count(*) - count(seller_state) AS n3 FROM sellers) s, (VALUES ('seller_id', n0), ('seller_zip_code_prefix', n1), ('seller_city', n2), ('seller_state', n3)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'seller_id' THEN n0 WHEN 'seller_zip_code_prefix' THEN n1 WHEN 'seller_city' THEN n2 WHEN 'seller_state' THEN n3 END AS null_count) v
WHERE v.null_count > 0
UNION ALL
SELECT 'products' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(product_id) AS n0, count(*) - count(product_category_name) AS n1, count(*) - count(product_name_lenght) AS n2, count(*) - count(product_description_lenght) AS n3, count(*) - count(product_photos_qty) AS n4, count(*) - count(product_weight_g) AS n5, count(*) - count(product_length_cm) AS n6, count(*) - count(product_height_cm) AS n7, count(*) - count(product_width_cm) AS n8 FROM products) s, (VALUES ('product_id', n0), ('product_category_name', n1), ('product_name_lenght', n2), ('product_description_lenght', n3), ('product_photos_qty', n4), ('product_weight_g', n5), ('product_length_cm', n6), ('product_height_cm', n7), ('product_width_cm', n8)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'product_id' THEN n0 WHEN 'product_category_name' THEN n1 WHEN 'product_name_lenght' THEN n2 WHEN 'product_description_lenght' THEN n3 WHEN 'product_photos_qty' THEN n4 WHEN 'product_weight_g' THEN n5 WHEN 'product_length_cm' THEN n6 WHEN 'product_height_cm' THEN n7 WHEN 'product_width_cm' THEN n8 END AS null_count) v
WHERE v.null_count > 0
UNION ALL
SELECT 'geolocation' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(geolocation_zip_code_prefix) AS n0, count(*) - count(geolocation_lat) AS n1, count(*) - count(geolocation_lng) AS n2, count(*) - count(geolocation_city) AS n3, count(*) - count(geolocation_state) AS n4 FROM geolocation) s, (VALUES ('geolocation_zip_code_prefix', n0), ('geolocation_lat', n1), ('geolocation_lng', n2), ('geolocation_city', n3), ('geolocation_state', n4)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'geolocation_zip_code_prefix' THEN n0 WHEN 'geolocation_lat' THEN n1 WHEN 'geolocation_lng' THEN n2 WHEN 'geolocation_city' THEN n3 WHEN 'geolocation_state' THEN n4 END AS null_count) v
WHERE v.null_count > 0
UNION ALL
SELECT 'category_names' AS table_name, v.column_name, v.null_count::BIGINT AS null_count, 100.0 * v.null_count / r AS null_pct
FROM (SELECT count(*) AS r, count(*) - count(product_category_name) AS n0, count(*) - count(product_category_name_english) AS n1 FROM category_names) s, (VALUES ('product_category_name', n0), ('product_category_name_english', n1)) AS x(column_name, col_ref),
LATERAL (SELECT x.column_name AS column_name, CASE x.column_name WHEN 'product_category_name' THEN n0 WHEN 'product_category_name_english' THEN n1 END AS null_count) v
WHERE v.null_count > 0
