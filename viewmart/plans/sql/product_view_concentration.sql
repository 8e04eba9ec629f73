SELECT product_id, count(*) AS views, row_number() OVER best AS rank,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER best / sum(count(*)) OVER () AS cumulative_share
FROM product_views
WHERE product_id IS NOT NULL
GROUP BY product_id
WINDOW best AS (ORDER BY count(*) DESC, product_id)
