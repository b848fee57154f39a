WITH i AS (SELECT DISTINCT * FROM order_items),
pc AS (SELECT p.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS category
       FROM products p LEFT JOIN category_names n USING (product_category_name)),
c AS (SELECT category, sum(price)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
             sum(price)::DOUBLE / count(DISTINCT order_id) AS rpo
      FROM i JOIN pc USING (product_id) WHERE category IS NOT NULL GROUP BY category),
l AS (SELECT category, rpo FROM c WHERE orders >= 50 ORDER BY rpo DESC, category LIMIT 1),
t AS (SELECT category, rpo FROM c ORDER BY revenue DESC, category LIMIT 1)
SELECT l.category AS leader, l.rpo AS leader_revenue_per_order, t.category AS top_category, l.rpo / t.rpo AS ratio
FROM l, t
