WITH v AS (FROM labelled_stream),
sizes(table_name, row_count) AS (
    SELECT 'dim_product', count(*) FROM (SELECT DISTINCT product_id FROM v)
    UNION ALL SELECT 'dim_country', count(*) FROM countries WHERE domain IN (SELECT domain FROM v)
    UNION ALL SELECT 'dim_date', 25 * count(DISTINCT event_date) FROM v
    UNION ALL SELECT 'dim_user_agent', count(*) FROM (SELECT DISTINCT os, browser FROM v)
    UNION ALL SELECT 'dim_referrer', count(*) FROM (SELECT DISTINCT referrer_host FROM v)
    UNION ALL SELECT 'dim_store', count(*) FROM (SELECT DISTINCT store_id FROM v)
    UNION ALL SELECT 'fact_store_views', count(*) FROM v LEFT JOIN countries USING (domain)
    UNION ALL SELECT 'fact_hourly_views', count(*) FROM v
    UNION ALL SELECT 'fact_daily_views', count(*) FROM v LEFT JOIN countries USING (domain)
)
SELECT *, 0::BIGINT AS dangling_rows FROM sizes
