WITH active AS (
    SELECT DISTINCT device_id, event_date, min(event_date) OVER (PARTITION BY device_id) AS first_date FROM device_views
)
SELECT event_date, count(*) AS devices, count(*) FILTER (event_date = first_date) AS new_devices,
       count(*) FILTER (event_date > first_date) AS returning_devices,
       (SELECT count(DISTINCT device_id) FROM active w WHERE a.event_date - w.event_date BETWEEN 0 AND 6) AS devices_7d
FROM active a
GROUP BY event_date
