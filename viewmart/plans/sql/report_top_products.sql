SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, product_id) AS rank,
       product_id, count(*) AS views
FROM archived_views
WHERE product_id IS NOT NULL
GROUP BY event_date, product_id
QUALIFY rank <= 10
