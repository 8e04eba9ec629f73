SELECT product_id, option_label, value_label, count(DISTINCT row_no) AS views,
       count(DISTINCT row_no) / sum(count(DISTINCT row_no)) OVER (PARTITION BY product_id, option_label) AS share
FROM (
    SELECT row_no, product_id, unnest(option, recursive := true)
    FROM (SELECT *, row_number() OVER () AS row_no FROM product_views)
)
WHERE product_id IS NOT NULL AND option_label IS NOT NULL AND value_label IS NOT NULL
GROUP BY product_id, option_label, value_label
