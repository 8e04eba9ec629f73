SELECT p.product_id, year, month, day, hour, count(*) AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY p.product_id, year, month, day) AS day_share
FROM stored_hourly_facts f
JOIN stored_dates d ON d.id = date_id
JOIN stored_products p ON p.id = f.product_id
WHERE hour BETWEEN 0 AND 23 AND p.product_id IS NOT NULL
GROUP BY p.product_id, year, month, day, hour
