SELECT event_date, slot::INT AS hour, count(*) FILTER (v.hour = slot) AS views
FROM (SELECT event_date, hour, unnest(range(24)) AS slot FROM archived_views WHERE product_id = '70001') v
GROUP BY event_date, slot
