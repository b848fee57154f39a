WITH i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT seller_id, sum(price) AS revenue FROM i WHERE seller_id IS NOT NULL GROUP BY 1),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue, seller_id) AS position,
             sum(revenue) OVER (ORDER BY revenue, seller_id ROWS UNBOUNDED PRECEDING)::DOUBLE / sum(revenue) OVER ()::DOUBLE AS cum,
             count(*) OVER () AS n, sum(revenue) OVER () AS total FROM s)
SELECT max(n)::BIGINT AS sellers,
       1 - min(CASE WHEN cum >= 0.20 THEN position::DOUBLE / n END) AS top_sellers_for_80pct,
       coalesce(sum(CASE WHEN position > n - floor(0.1 * n) THEN revenue END)::DOUBLE / max(total)::DOUBLE, 0.0) AS top_decile_revenue_share
FROM r
