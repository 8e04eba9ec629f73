WITH v AS (FROM labelled_stream),
growth(table_name, rows_before, rows_added) AS (
    SELECT 'dim_product', (SELECT count(*) FROM stored_products), count(*)
    FROM (SELECT product_id FROM v EXCEPT SELECT product_id FROM stored_products)
    UNION ALL
    SELECT 'dim_country', (SELECT count(*) FROM stored_countries), count(*)
    FROM (SELECT domain, country_name FROM v JOIN countries USING (domain)
          EXCEPT SELECT domain, country_name FROM stored_countries)
    UNION ALL
    SELECT 'dim_date', (SELECT count(*) FROM stored_dates), 25 * count(*)
    FROM (SELECT year(t), month(t), day(t) FROM v EXCEPT SELECT year, month, day FROM stored_dates)
    UNION ALL
    SELECT 'dim_user_agent', (SELECT count(*) FROM stored_agents), count(*)
    FROM (SELECT os, browser FROM v EXCEPT SELECT os, browser FROM stored_agents)
    UNION ALL
    SELECT 'dim_referrer', (SELECT count(*) FROM stored_referrers), count(*)
    FROM (SELECT referrer_host FROM v EXCEPT SELECT referrer_url FROM stored_referrers)
    UNION ALL
    SELECT 'dim_store', (SELECT count(*) FROM stored_stores), count(*)
    FROM (SELECT store_id FROM v EXCEPT SELECT store_id FROM stored_stores)
    UNION ALL
    SELECT 'fact_store_views', 0, count(*) FROM v LEFT JOIN known_countries USING (domain)
    UNION ALL
    SELECT 'fact_hourly_views', (SELECT count(*) FROM stored_hourly_facts), count(*) FROM v
    UNION ALL
    SELECT 'fact_daily_views', (SELECT count(*) FROM stored_daily_facts), count(*)
    FROM v LEFT JOIN known_countries USING (domain)
)
SELECT *, rows_before + rows_added AS rows_after FROM growth
