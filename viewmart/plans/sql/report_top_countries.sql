SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, country_name) AS rank,
       country_name, count(*) AS views
FROM archived_views JOIN countries USING (domain)
GROUP BY event_date, country_name
QUALIFY rank <= 10
