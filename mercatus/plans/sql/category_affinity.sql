WITH x AS (SELECT DISTINCT customer_unique_id AS who, coalesce(product_category_name_english, p.product_category_name) AS c
           FROM order_items i JOIN (SELECT DISTINCT order_id, customer_id FROM market_orders) USING (order_id)
           JOIN customers USING (customer_id) JOIN products p ON i.product_id = p.product_id
           LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
           WHERE p.product_category_name IS NOT NULL),
n AS (SELECT c, count(*) AS persons FROM x GROUP BY 1)
SELECT a.c AS category_a, b.c AS category_b, count(*) AS persons_both, any_value(na.persons) AS persons_a,
       any_value(nb.persons) AS persons_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT who) FROM x) / (any_value(na.persons)::DOUBLE * any_value(nb.persons)) AS lift
FROM x a JOIN x b ON a.who = b.who AND a.c < b.c JOIN n na ON na.c = a.c JOIN n nb ON nb.c = b.c GROUP BY 1, 2
