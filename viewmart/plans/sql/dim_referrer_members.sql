SELECT referrer_url AS referrer_host, false AS is_new FROM stored_referrers
UNION ALL
SELECT *, true FROM (SELECT referrer_host FROM archived EXCEPT SELECT referrer_url FROM stored_referrers)
