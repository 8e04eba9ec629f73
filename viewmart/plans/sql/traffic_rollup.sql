SELECT grouping(event_date, domain, store_id)::INT AS rolled_up, event_date, domain, store_id, count(*) AS views,
       count(DISTINCT nullif(device_id, '')) AS devices, count(DISTINCT product_id) AS products
FROM archived_views
GROUP BY CUBE (event_date, domain, store_id)
HAVING count(*) > 0
