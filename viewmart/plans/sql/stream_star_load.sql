SELECT fact, store_id, country_name, product_id, referrer_host, browser, os, event_date, hour,
       count(*) AS fact_rows
FROM (
    SELECT 'store' AS fact, store_id, country_name FROM streamed_views LEFT JOIN countries USING (domain)
    UNION ALL BY NAME
    SELECT 'hourly' AS fact, product_id, browser, os, event_date, hour FROM labelled_stream
    UNION ALL BY NAME
    SELECT 'daily' AS fact, country_name, product_id, referrer_host, event_date, 24 AS hour
    FROM streamed_views LEFT JOIN countries USING (domain)
)
GROUP BY ALL
