SELECT partition_no, offset_no, local_time, product_id, store_id, current_url, referrer_url, user_agent
FROM decoded
WHERE doc IS NOT NULL
