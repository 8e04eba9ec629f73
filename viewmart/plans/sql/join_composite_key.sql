SELECT id, os, browser,
       (SELECT min(d.id) FROM stored_agents d WHERE d.os = v.os AND d.browser = v.browser) AS user_agent_key,
       year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS day, hour,
       (SELECT min(d.id) FROM stored_dates d
        WHERE d.year = year(t) AND d.month = month(t) AND d.day = day(t) AND d.hour = v.hour) AS date_key
FROM labelled_views v
