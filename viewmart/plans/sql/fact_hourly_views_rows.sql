SELECT product_id, os, browser, CASE WHEN s.hour IS NOT NULL THEN event_date END AS event_date, s.hour,
       count(*) AS fact_rows
FROM labelled_views v
LEFT JOIN (SELECT DISTINCT year, month, day, hour FROM date_slots) s
       ON s.year = year(t) AND s.month = month(t) AND s.day = day(t) AND s.hour = v.hour
GROUP BY ALL
