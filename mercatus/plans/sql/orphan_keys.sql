WITH rel(child, parent) AS (VALUES ('order_items.order_id', 'market_orders.order_id'), ('order_items.seller_id', 'sellers.seller_id'),
  ('order_items.product_id', 'products.product_id'), ('market_orders.customer_id', 'customers.customer_id'),
  ('order_payments.order_id', 'market_orders.order_id'), ('order_reviews.order_id', 'market_orders.order_id')),
o AS (
  SELECT 'order_items.order_id' AS child, order_id AS k FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_items.seller_id', seller_id FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
  UNION ALL SELECT 'order_items.product_id', product_id FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'market_orders.customer_id', customer_id FROM market_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_payments.order_id', order_id FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_reviews.order_id', order_id FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL))
SELECT rel.child, rel.parent, count(DISTINCT o.k)::BIGINT AS orphan_keys, count(o.k)::BIGINT AS orphan_rows
FROM rel LEFT JOIN o ON o.child = rel.child GROUP BY rel.child, rel.parent
