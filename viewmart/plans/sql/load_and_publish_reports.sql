WITH hourly AS (FROM labelled_stream WHERE event_date = DATE '2024-03-14'),
daily AS (FROM hourly LEFT JOIN countries USING (domain)),
lists AS (
    SELECT 'top_products' AS report, 10 AS size, product_id AS item FROM hourly
    UNION ALL SELECT 'top_countries', 10, country_name FROM daily
    UNION ALL SELECT 'top_referrers', 5, referrer_host FROM daily
)
SELECT report, item, sub_item, hour, rank, views
FROM (
    SELECT report, item, count(*) AS views,
           row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, item) AS rank
    FROM lists WHERE item IS NOT NULL GROUP BY report, size, item QUALIFY rank <= size
    UNION ALL BY NAME
    SELECT 'stores_by_country' AS report, country_name AS item, store_id::VARCHAR AS sub_item, count(*) AS views,
           row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, store_id) AS rank
    FROM streamed_views JOIN countries USING (domain) WHERE store_id IS NOT NULL GROUP BY country_name, store_id
    UNION ALL BY NAME
    SELECT 'product_hourly' AS report, '70001' AS item, h::INT AS hour, count(t) AS views
    FROM range(24) hours(h) LEFT JOIN hourly ON hourly.hour = h AND product_id = '70001' GROUP BY h
    UNION ALL BY NAME
    SELECT 'browser_os_hourly' AS report, browser AS item, os AS sub_item, hour, count(*) AS views
    FROM hourly GROUP BY ALL
)
