SELECT id, referrer_url, referrer_host,
       coalesce(referrer_host <> '' AND referrer_host = page_host, false) AS same_site
FROM archived
