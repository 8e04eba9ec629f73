SELECT event_date, country_name, sum(1 / coalesce(sharers, 1)) AS split_views, count(*) AS touching_views
FROM archived_views
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY domain) AS sharers FROM countries) USING (domain)
GROUP BY ALL
