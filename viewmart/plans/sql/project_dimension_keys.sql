SELECT 'dim_product' AS dimension, product_id AS member, id AS key FROM stored_products
UNION ALL SELECT 'dim_country', domain || '|' || country_name, id FROM stored_countries
UNION ALL SELECT 'dim_date', concat_ws('|', year, month, day, hour), id FROM stored_dates
UNION ALL SELECT 'dim_user_agent', os || '|' || browser, id FROM stored_agents
UNION ALL SELECT 'dim_referrer', referrer_url, id FROM stored_referrers
UNION ALL SELECT 'dim_store', store_id::VARCHAR, id FROM stored_stores
