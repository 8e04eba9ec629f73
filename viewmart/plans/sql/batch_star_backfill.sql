WITH slots AS (SELECT DISTINCT year, month, day, hour FROM date_slots),
v AS (SELECT year(t) AS year, month(t) AS month, day(t) AS day, hour, domain FROM archived_views),
fact_rows AS (
    SELECT 'hourly' AS fact, year, month, day FROM stored_hourly_facts JOIN stored_dates ON id = date_id
    UNION ALL
    SELECT 'daily', year, month, day FROM stored_daily_facts JOIN stored_dates ON id = date_id
    UNION ALL
    SELECT 'hourly', year, month, day FROM v JOIN slots USING (year, month, day, hour)
    UNION ALL
    SELECT 'daily', year, month, day
    FROM v JOIN slots USING (year, month, day) LEFT JOIN known_countries USING (domain)
    WHERE slots.hour = 24
)
SELECT d.*, count(*) FILTER (fact = 'hourly') AS hourly_rows, count(*) FILTER (fact = 'daily') AS daily_rows
FROM (SELECT DISTINCT year, month, day, is_new FROM date_slots) d
LEFT JOIN fact_rows USING (year, month, day)
GROUP BY ALL
