SELECT store_id, count(*) AS dwells, min(dwell) FILTER (100 * position >= 50 * n) AS p50,
       min(dwell) FILTER (100 * position >= 90 * n) AS p90, min(dwell) FILTER (100 * position >= 99 * n) AS p99
FROM (
    SELECT v.store_id, later.second - v.second AS dwell,
           row_number() OVER (PARTITION BY v.store_id ORDER BY dwell) AS position,
           count(*) OVER (PARTITION BY v.store_id) AS n
    FROM device_views v
    ASOF JOIN device_views later ON later.device_id = v.device_id AND v.second < later.second
    WHERE dwell <= 1800
)
GROUP BY store_id
