SELECT event_date, store_id, channel, count(*) AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date, store_id) AS share
FROM (
    SELECT event_date, store_id,
           CASE WHEN coalesce(referrer_host, '') = '' THEN 'direct'
                WHEN lower(referrer_host) = lower(page_host) THEN 'same_site'
                WHEN lower(referrer_host) IN (SELECT lower(page_host) FROM archived_views) THEN 'sister_site'
                ELSE 'external' END AS channel
    FROM archived_views
)
GROUP BY event_date, store_id, channel
