WITH o AS (SELECT DISTINCT * FROM market_orders), c AS (SELECT customer_id, upper(trim(customer_state)) AS st FROM customers),
b AS (SELECT c.st AS state, count(DISTINCT o.order_id) AS bought FROM o JOIN c USING (customer_id) WHERE c.st IS NOT NULL GROUP BY 1),
s AS (SELECT upper(trim(sl.seller_state)) AS state, count(DISTINCT i.order_id) AS sold
      FROM order_items i JOIN o USING (order_id) JOIN sellers sl USING (seller_id)
      WHERE upper(trim(sl.seller_state)) IS NOT NULL GROUP BY 1),
f AS (SELECT coalesce(s.state, b.state) AS state, coalesce(sold, 0)::BIGINT AS sold, coalesce(bought, 0)::BIGINT AS bought
      FROM s FULL JOIN b ON s.state = b.state)
SELECT (row_number() OVER (ORDER BY bought DESC, state))::INT AS rank, state, sold, bought
FROM f ORDER BY bought DESC, state LIMIT 10
