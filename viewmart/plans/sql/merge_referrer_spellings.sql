SELECT min(id) AS referrer_key, referrer_host, count(DISTINCT id) AS members, count(referrer_url_id) AS fact_rows
FROM (
    SELECT id, string_split(regexp_extract(referrer_url, '^[^?#]*'), '@')[-1] AS with_port,
           nullif(regexp_replace(lower(string_split(with_port, ':')[1]), '\.$', ''), '') AS referrer_host
    FROM stored_referrers
)
LEFT JOIN stored_daily_facts ON referrer_url_id = id
GROUP BY referrer_host
