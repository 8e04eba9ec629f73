SELECT product_id, year, month, day, count(*) FILTER (stored) AS views_before, count(*) AS views,
       CASE WHEN bool_and(stored) THEN 'kept' WHEN bool_or(stored) THEN 'updated' ELSE 'inserted' END AS action
FROM (
    SELECT p.product_id, year, month, day, true AS stored
    FROM stored_hourly_facts f
    JOIN stored_products p ON p.id = f.product_id
    JOIN stored_dates d ON d.id = date_id
    UNION ALL
    SELECT product_id, year(t)::INT, month(t)::INT, day(t)::INT, false FROM archived_views
)
WHERE product_id IS NOT NULL
GROUP BY ALL
