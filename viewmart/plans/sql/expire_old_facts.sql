WITH combinations AS (
    SELECT 'hourly' AS fact, date_id, views FROM (SELECT *, count(*) AS views FROM stored_hourly_facts GROUP BY ALL)
    UNION ALL
    SELECT 'daily', date_id, views FROM (SELECT *, count(*) AS views FROM stored_daily_facts GROUP BY ALL)
)
SELECT fact, year, month, day, coalesce(sum(views) FILTER (NOT expired), 0)::BIGINT AS kept_rows,
       count(*) FILTER (expired) AS summary_rows, coalesce(sum(views) FILTER (expired), 0)::BIGINT AS summary_views
FROM (
    SELECT *, id IS NOT NULL AND [year, month, day] < [2024, 3, 5] AS expired
    FROM combinations LEFT JOIN stored_dates ON id = date_id
)
GROUP BY ALL
