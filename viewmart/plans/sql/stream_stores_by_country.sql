SELECT country_name, store_id, count(*) AS views,
       row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, store_id) AS rank
FROM streamed_views JOIN countries USING (domain)
WHERE store_id IS NOT NULL
GROUP BY country_name, store_id
