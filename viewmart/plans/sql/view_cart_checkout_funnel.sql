WITH viewed AS (
    SELECT *, min(t) FILTER (collection = 'view_product_detail')
                  OVER (PARTITION BY event_date, store_id, device_id) AS first_view
    FROM device_views
),
carted AS (
    SELECT *, min(t) FILTER (collection = 'add_to_cart' AND t >= first_view)
                  OVER (PARTITION BY event_date, store_id, device_id) AS first_cart
    FROM viewed
)
SELECT event_date, store_id, count(DISTINCT device_id) AS viewed,
       count(DISTINCT device_id) FILTER (first_cart IS NOT NULL) AS carted,
       count(DISTINCT device_id) FILTER (collection = 'checkout' AND t >= first_cart) AS checked_out
FROM carted
WHERE first_view IS NOT NULL
GROUP BY event_date, store_id
