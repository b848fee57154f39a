WITH i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT seller_id, sum(price) AS revenue FROM i WHERE seller_id IS NOT NULL GROUP BY 1),
r AS (SELECT seller_id, revenue, row_number() OVER (ORDER BY revenue, seller_id) AS position,
             sum(revenue) OVER (ORDER BY revenue, seller_id ROWS UNBOUNDED PRECEDING) AS running,
             sum(revenue) OVER () AS total, count(*) OVER () AS n FROM s)
SELECT seller_id, position::BIGINT AS position, revenue::DOUBLE AS revenue,
       running::DOUBLE / total::DOUBLE AS cum_revenue_share, position::DOUBLE / n AS seller_share
FROM r
