SELECT partition_no, offset_no, id, local_time, product_id
FROM decoded
WHERE doc IS NOT NULL
QUALIFY coalesce(id, '') = '' OR row_number() OVER (PARTITION BY id ORDER BY received_at, partition_no, offset_no) = 1
