SELECT country_name, row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, s.store_id) AS rank,
       s.store_id, count(*) AS views
FROM stored_store_facts f
JOIN stored_countries c ON c.id = f.country_id
JOIN stored_stores s ON s.id = f.store_id
WHERE s.store_id IS NOT NULL
GROUP BY country_name, s.store_id
