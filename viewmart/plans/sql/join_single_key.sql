SELECT id,
       product_id, (SELECT min(d.id) FROM stored_products d WHERE d.product_id = v.product_id) AS product_key,
       referrer_host, (SELECT min(d.id) FROM stored_referrers d WHERE d.referrer_url = v.referrer_host) AS referrer_key,
       store_id, (SELECT min(d.id) FROM stored_stores d WHERE d.store_id = v.store_id) AS store_key
FROM archived_views v
