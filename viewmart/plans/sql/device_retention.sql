SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(DISTINCT device_id) AS devices,
       devices / first(devices) OVER (PARTITION BY cohort_week ORDER BY week) AS retention
FROM (
    SELECT device_id, date_trunc('week', t)::DATE AS week, min(week) OVER (PARTITION BY device_id) AS cohort_week
    FROM device_views
)
GROUP BY cohort_week, week
