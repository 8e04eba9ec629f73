WITH hourly AS (
    SELECT year, month, day, count(*) AS n, count(DISTINCT product_id) AS products
    FROM stored_hourly_facts JOIN stored_dates ON id = date_id GROUP BY ALL
),
daily AS (
    SELECT year, month, day, count(*) AS n, sum(1 / coalesce(sharers, 1)) AS views
    FROM stored_daily_facts JOIN stored_dates d ON d.id = date_id
    LEFT JOIN (SELECT id, count(*) OVER (PARTITION BY domain) AS sharers FROM stored_countries) c ON c.id = country_id
    GROUP BY ALL
),
days AS (SELECT year, month, day, list(hour) AS slots FROM stored_dates GROUP BY ALL),
reloaded AS (
    SELECT year, month, day, count(*) FILTER (list_contains(slots, hour)) AS hourly_rows,
           count(DISTINCT product_id) FILTER (list_contains(slots, hour)) AS products,
           sum(CASE WHEN list_contains(slots, 24) THEN coalesce(sharers, 1) ELSE 0 END)::BIGINT AS daily_rows
    FROM archived_views JOIN days ON year = year(t) AND month = month(t) AND day = day(t)
    LEFT JOIN (SELECT domain, count(*) AS sharers FROM known_countries GROUP BY ALL) USING (domain)
    GROUP BY ALL
)
SELECT year, month, day,
       CASE WHEN abs(coalesce(d.views, 0) - coalesce(h.n, 0)) < 0.01 THEN 'kept'
            WHEN r.hourly_rows IS NULL THEN 'no_archive' ELSE 'rebuilt' END AS action,
       coalesce(h.n, 0) AS hourly_before, coalesce(d.n, 0) AS daily_before,
       if(action = 'rebuilt', r.hourly_rows, hourly_before) AS hourly_after,
       if(action = 'rebuilt', r.daily_rows, daily_before) AS daily_after,
       if(action = 'rebuilt', r.products, coalesce(h.products, 0)) AS products_after
FROM days
LEFT JOIN hourly h USING (year, month, day)
LEFT JOIN daily d USING (year, month, day)
LEFT JOIN reloaded r USING (year, month, day)
