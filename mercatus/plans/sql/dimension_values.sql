WITH o AS (SELECT DISTINCT * FROM market_orders), c AS (SELECT customer_id, upper(trim(customer_state)) AS st FROM customers),
pc AS (SELECT p.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS category
       FROM products p LEFT JOIN category_names n USING (product_category_name)),
v AS (SELECT DISTINCT 'state' AS dimension, c.st AS value FROM o JOIN c USING (customer_id) WHERE c.st IS NOT NULL
      UNION
      SELECT DISTINCT 'category', pc.category FROM order_items i JOIN o USING (order_id) JOIN pc USING (product_id)
      WHERE pc.category IS NOT NULL)
SELECT dimension, value, (row_number() OVER (PARTITION BY dimension ORDER BY value))::INT AS position FROM v
