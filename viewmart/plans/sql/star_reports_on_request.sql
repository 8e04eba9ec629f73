WITH slots AS (SELECT id AS date_id, hour FROM stored_dates WHERE year = 2024 AND month = 3 AND day = 7),
daily AS (FROM stored_daily_facts JOIN slots USING (date_id) WHERE hour = 24),
hourly AS (FROM stored_hourly_facts JOIN slots USING (date_id) WHERE hour BETWEEN 0 AND 23),
items AS (
    SELECT 'top_products' AS report, d.product_id AS item FROM daily f JOIN stored_products d ON d.id = f.product_id
    UNION ALL
    SELECT 'top_countries', country_name FROM daily JOIN stored_countries ON id = country_id
    UNION ALL
    SELECT 'top_referrers', referrer_url FROM daily JOIN stored_referrers ON id = referrer_url_id
)
SELECT report, item, sub_item, hour, rank, views
FROM (
    SELECT report, item, row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, item) AS rank, count(*) AS views
    FROM items WHERE item IS NOT NULL GROUP BY report, item
    QUALIFY rank <= CASE report WHEN 'top_referrers' THEN 5 ELSE 10 END
    UNION ALL BY NAME
    SELECT 'stores_by_country' AS report, country_name AS item, s.store_id::TEXT AS sub_item,
           row_number() OVER (ORDER BY count(*) DESC, s.store_id) AS rank, count(*) AS views
    FROM stored_store_facts f JOIN stored_countries c ON c.id = country_id JOIN stored_stores s ON s.id = f.store_id
    WHERE s.store_id IS NOT NULL AND country_name = (SELECT min(country_name) FROM stored_countries WHERE domain = 'xc')
    GROUP BY country_name, s.store_id
    UNION ALL BY NAME
    SELECT 'product_hourly' AS report, '70001' AS item, h::INT AS hour,
           (SELECT count(*) FROM hourly f JOIN stored_products p ON p.id = f.product_id
            WHERE p.product_id = '70001' AND f.hour = h) AS views
    FROM range(24) hours(h)
    UNION ALL BY NAME
    SELECT 'browser_os_hourly' AS report, browser AS item, os AS sub_item, hour, count(*) AS views
    FROM hourly LEFT JOIN stored_agents ON id = user_agent_id GROUP BY ALL
)
