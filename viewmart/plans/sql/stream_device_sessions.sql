SELECT device_id, min(t) AS session_start, max(t) AS session_end, count(*) AS views
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY second) AS session
    FROM (
        SELECT *, CASE WHEN second - lag(second) OVER (PARTITION BY device_id ORDER BY second) <= 1800
                       THEN 0 ELSE 1 END AS opens
        FROM streamed_views
        WHERE device_id <> ''
    )
)
GROUP BY device_id, session
