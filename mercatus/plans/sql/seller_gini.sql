WITH i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT seller_id, sum(price)::DOUBLE AS x FROM i WHERE seller_id IS NOT NULL GROUP BY 1),
r AS (SELECT x, row_number() OVER (ORDER BY x, seller_id) AS i FROM s),
a AS (SELECT count(*)::DOUBLE AS n, sum(i * x) AS ix, sum(x) AS total, min(x) AS mn FROM r)
SELECT n::BIGINT AS sellers, 2 * ix / (n * total) - (n + 1) / n + mn / (n * total) AS gini_report,
       2 * ix / (n * total) - (n + 1) / n AS gini_textbook
FROM a
