WITH f AS (SELECT * EXCLUDE (id) FROM stored_daily_facts JOIN stored_dates ON id = date_id WHERE hour = 24),
items AS (
    SELECT year, month, day, 'product' AS board, d.product_id AS item
    FROM f JOIN stored_products d ON d.id = f.product_id
    UNION ALL
    SELECT year, month, day, 'country', country_name FROM f JOIN stored_countries d ON d.id = country_id
    UNION ALL
    SELECT year, month, day, 'referrer', referrer_url FROM f JOIN stored_referrers d ON d.id = referrer_url_id
)
SELECT year, month, day, board,
       row_number() OVER (PARTITION BY year, month, day, board ORDER BY count(*) DESC, item) AS rank,
       item, count(*) AS views
FROM items
WHERE item IS NOT NULL
GROUP BY year, month, day, board, item
QUALIFY rank <= CASE board WHEN 'referrer' THEN 5 ELSE 10 END
