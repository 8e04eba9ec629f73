SELECT year, month, day, count(*) FILTER (weight IS NULL) AS hourly_rows, count(weight) AS daily_rows,
       coalesce(sum(weight), 0) AS daily_views, abs(daily_views - hourly_rows) < 0.01 AS agrees
FROM (
    SELECT date_id, NULL AS weight FROM stored_hourly_facts
    UNION ALL
    SELECT date_id, 1 / coalesce(sharers, 1)
    FROM stored_daily_facts
    LEFT JOIN (SELECT id, count(*) OVER (PARTITION BY domain) AS sharers FROM stored_countries) ON id = country_id
)
LEFT JOIN stored_dates ON id = date_id
GROUP BY year, month, day
