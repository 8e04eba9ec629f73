SELECT 'dim_product' AS dimension, product_id AS member FROM archived_views
UNION SELECT 'dim_country', domain || '|' || country_name FROM archived_views JOIN countries USING (domain)
UNION SELECT 'dim_date', concat_ws('|', year, month, day, unnest(range(25))) FROM view_days
UNION SELECT 'dim_user_agent', os || '|' || browser FROM labelled_views
UNION SELECT 'dim_referrer', referrer_host FROM archived_views
UNION SELECT 'dim_store', store_id::VARCHAR FROM archived_views
