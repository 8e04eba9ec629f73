SELECT event_date, board, row_number() OVER (PARTITION BY event_date, board ORDER BY count(*) DESC, item) AS rank,
       item, count(*) AS views
FROM (
    SELECT event_date, 'product' AS board, product_id AS item FROM streamed_views
    UNION ALL SELECT event_date, 'country', country_name FROM streamed_views JOIN countries USING (domain)
    UNION ALL SELECT event_date, 'referrer', referrer_host FROM streamed_views
)
WHERE item IS NOT NULL
GROUP BY event_date, board, item
QUALIFY rank <= CASE board WHEN 'referrer' THEN 5 ELSE 10 END
