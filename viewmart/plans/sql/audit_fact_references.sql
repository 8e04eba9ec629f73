WITH links(fact_table, id_column, dimension) AS (
    VALUES ('stored_hourly_facts', 'product_id', 'products'), ('stored_hourly_facts', 'user_agent_id', 'agents'),
           ('stored_hourly_facts', 'date_id', 'dates'), ('stored_daily_facts', 'country_id', 'countries'),
           ('stored_daily_facts', 'product_id', 'products'), ('stored_daily_facts', 'referrer_url_id', 'referrers'),
           ('stored_daily_facts', 'date_id', 'dates')
),
members AS (
    SELECT 'products' AS dimension, id FROM stored_products
    UNION ALL SELECT 'agents', id FROM stored_agents
    UNION ALL SELECT 'dates', id FROM stored_dates
    UNION ALL SELECT 'countries', id FROM stored_countries
    UNION ALL SELECT 'referrers', id FROM stored_referrers
),
uses AS (
    SELECT 'stored_hourly_facts' AS fact_table, *
    FROM stored_hourly_facts UNPIVOT INCLUDE NULLS (id FOR id_column IN (product_id, user_agent_id, date_id))
    UNION ALL
    SELECT 'stored_daily_facts', *
    FROM stored_daily_facts
    UNPIVOT INCLUDE NULLS (id FOR id_column IN (country_id, product_id, referrer_url_id, date_id))
)
SELECT l.fact_table, l.id_column, count(u.fact_table) AS fact_rows,
       count(u.fact_table) - count(u.id) AS null_rows,
       count(u.id) - count(m.id) AS dangling_rows,
       count(DISTINCT u.id) - count(DISTINCT m.id) AS dangling_ids,
       (SELECT count(*) FROM members WHERE dimension = l.dimension) - count(DISTINCT m.id) AS unused_members
FROM links l
LEFT JOIN uses u ON u.fact_table = l.fact_table AND u.id_column = l.id_column
LEFT JOIN members m ON m.dimension = l.dimension AND m.id = u.id
GROUP BY l.fact_table, l.id_column, l.dimension
