SELECT url_field, raw_host, clean_host, string_split(clean_host, '.')[-1] AS clean_domain, count(*) AS urls
FROM (
    SELECT url_field, string_split(url, '/')[3] AS raw_host,
           regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)', 1) AS found,
           nullif(regexp_replace(lower(found), '\.$', ''), '') AS clean_host
    FROM (
        SELECT 'current_url' AS url_field, current_url AS url FROM product_views
        UNION ALL
        SELECT 'referrer_url', referrer_url FROM product_views
    )
)
GROUP BY ALL
