WITH hours AS (
    SELECT store_id, event_date, hour, count(*) AS views FROM archived_views WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT h.*, coalesce(sum(b.views) FILTER (b.hour = h.hour), 0) / count(DISTINCT b.event_date) AS baseline,
       (h.views - baseline) / sqrt(baseline + 1) AS score
FROM hours h
JOIN hours b ON b.store_id = h.store_id AND h.event_date - b.event_date BETWEEN 1 AND 7
GROUP BY h.store_id, h.event_date, h.hour, h.views
HAVING count(DISTINCT b.event_date) >= 3 AND score > 5
