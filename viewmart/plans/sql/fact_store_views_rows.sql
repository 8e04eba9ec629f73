SELECT store_id, c.domain, country_name, count(*) AS fact_rows
FROM archived e LEFT JOIN known_countries c ON c.domain = e.domain
GROUP BY ALL
