SELECT id, year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS day,
       (SELECT min(d.id) FROM stored_dates d
        WHERE d.year = year(t) AND d.month = month(t) AND d.day = day(t) AND d.hour = 24) AS date_key
FROM archived_views
