SELECT device_id, min(t) AS session_start, max(t) AS session_end, count(*) AS views,
       count(DISTINCT product_id) AS products, count(*) FILTER (collection = 'add_to_cart') AS cart_adds
FROM session_views
GROUP BY device_id, session
