SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, referrer_host) AS rank,
       referrer_host, count(*) AS views
FROM archived_views
WHERE referrer_host IS NOT NULL
GROUP BY event_date, referrer_host
QUALIFY rank <= 5
