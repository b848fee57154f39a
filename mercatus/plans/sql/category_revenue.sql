WITH i AS (SELECT DISTINCT * FROM order_items),
pc AS (SELECT p.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS category
       FROM products p LEFT JOIN category_names n USING (product_category_name))
SELECT category, sum(price)::DOUBLE AS revenue, count(DISTINCT order_id)::BIGINT AS orders,
       sum(price)::DOUBLE / count(DISTINCT order_id) AS revenue_per_order
FROM i JOIN pc USING (product_id) WHERE category IS NOT NULL GROUP BY category
