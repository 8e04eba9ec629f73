SELECT country_name, row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, store_id) AS rank,
       store_id, count(*) AS views
FROM archived JOIN countries USING (domain)
WHERE store_id IS NOT NULL
GROUP BY country_name, store_id
