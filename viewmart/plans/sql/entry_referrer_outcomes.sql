SELECT entry_host, count(*) AS sessions, count(*) FILTER (views = 1) AS bounces,
       count(*) FILTER (carted) AS cart_sessions, avg(seconds) AS mean_seconds
FROM (
    SELECT min(referrer_host) FILTER (second = opening) AS entry_host, count(*) AS views,
           bool_or(collection = 'add_to_cart') AS carted, max(second) - min(second) AS seconds
    FROM (SELECT *, min(second) OVER (PARTITION BY device_id, session) AS opening FROM session_views)
    GROUP BY device_id, session
)
GROUP BY entry_host
