SELECT CASE WHEN s.year IS NOT NULL THEN event_date END AS event_date, c.domain, country_name, product_id,
       referrer_host, count(*) AS fact_rows
FROM archived_views v
LEFT JOIN known_countries c ON c.domain = v.domain
LEFT JOIN (SELECT DISTINCT year, month, day FROM date_slots WHERE hour = 24) s
       ON s.year = year(t) AND s.month = month(t) AND s.day = day(t)
GROUP BY ALL
