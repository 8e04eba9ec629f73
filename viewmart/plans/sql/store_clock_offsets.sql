SELECT store_id, offset_minutes, count(*) AS views,
       row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, offset_minutes) = 1 AS is_usual
FROM (
    SELECT store_id, 15 * floor((second - time_stamp::BIGINT + 450) / 900)::BIGINT AS offset_minutes
    FROM archived_views
    WHERE store_id IS NOT NULL AND regexp_full_match(time_stamp, '[0-9]{1,10}')
)
GROUP BY store_id, offset_minutes
