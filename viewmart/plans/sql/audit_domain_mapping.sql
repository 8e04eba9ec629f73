SELECT domain, views, n AS countries,
       CASE WHEN domain IS NULL THEN 'no_host' WHEN n = 0 THEN 'unlisted' WHEN n = 1 THEN 'single'
            ELSE 'shared' END AS status,
       CASE WHEN n > 1 THEN views * (n - 1) ELSE 0 END AS extra_fact_rows
FROM (
    SELECT domain, count(*) AS views, (SELECT count(*) FROM countries c WHERE c.domain = e.domain) AS n
    FROM archived e
    GROUP BY domain
)
