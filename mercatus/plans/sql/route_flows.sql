WITH o AS (SELECT DISTINCT * FROM market_orders), c AS (SELECT customer_id, upper(trim(customer_state)) AS st FROM customers), ri AS (SELECT DISTINCT i2.order_id, i2.order_item_id, i2.seller_id, i2.price FROM order_items i2),
rs AS (SELECT upper(trim(s.seller_state)) AS seller_state, c.st AS customer_state, ri.order_id, ri.price
       FROM ri JOIN o USING (order_id) JOIN c ON c.customer_id = o.customer_id JOIN sellers s ON s.seller_id = ri.seller_id
       WHERE c.st IS NOT NULL AND upper(trim(s.seller_state)) IS NOT NULL),
rf AS (SELECT seller_state, customer_state, count(DISTINCT order_id)::BIGINT AS orders, sum(price)::DOUBLE AS revenue
       FROM rs GROUP BY 1, 2)
SELECT * FROM rf
