SELECT id, t AS event_time, event_date, hour, product_id, store_id, domain,
       (SELECT string_agg(country_name, '|' ORDER BY country_name) FROM countries c WHERE c.domain = v.domain)
           AS country_names,
       referrer_host, browser, os
FROM labelled_views v
