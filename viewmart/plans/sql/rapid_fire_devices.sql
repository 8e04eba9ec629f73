SELECT device_id, max(in_minute) AS peak_views, first(t ORDER BY in_minute DESC, t) AS peak_start,
       count(*) AS views, count(DISTINCT product_id) AS products
FROM (
    SELECT *, count(*) OVER (PARTITION BY device_id ORDER BY second RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING)
                  AS in_minute
    FROM device_views
)
GROUP BY device_id
HAVING peak_views >= 10
