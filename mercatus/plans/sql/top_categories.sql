WITH i AS (SELECT DISTINCT * FROM order_items),
pc AS (SELECT p.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS category
       FROM products p LEFT JOIN category_names n USING (product_category_name)),
c AS (SELECT category, sum(price)::DOUBLE AS revenue, count(DISTINCT order_id)::BIGINT AS orders
      FROM i JOIN pc USING (product_id) WHERE category IS NOT NULL GROUP BY category)
SELECT (row_number() OVER (ORDER BY revenue DESC, category))::INT AS rank, category, revenue, orders
FROM c ORDER BY revenue DESC, category LIMIT 15
