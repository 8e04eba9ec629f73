SELECT 'dim_product' AS dimension, product_id AS member
FROM (SELECT product_id FROM archived_views EXCEPT SELECT product_id FROM stored_products)
UNION ALL
SELECT 'dim_country', domain || '|' || country_name
FROM (SELECT domain, country_name FROM archived_views JOIN countries USING (domain)
      EXCEPT SELECT domain, country_name FROM stored_countries)
UNION ALL
SELECT 'dim_date', concat_ws('|', year, month, day, hour) FROM date_slots WHERE is_new
UNION ALL
SELECT 'dim_user_agent', os || '|' || browser
FROM (SELECT os, browser FROM labelled_views EXCEPT SELECT os, browser FROM stored_agents)
UNION ALL
SELECT 'dim_referrer', referrer_host
FROM (SELECT referrer_host FROM archived_views EXCEPT SELECT referrer_url FROM stored_referrers)
UNION ALL
SELECT 'dim_store', store_id::VARCHAR
FROM (SELECT store_id FROM archived_views EXCEPT SELECT store_id FROM stored_stores)
