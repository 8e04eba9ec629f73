SELECT received::DATE AS received_date, hour(received)::INT AS received_hour,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early' WHEN delay <= 60 THEN 'minute'
            WHEN delay <= 3600 THEN 'hour' WHEN delay <= 86400 THEN 'day' ELSE 'older' END AS band,
       count(*) AS messages, max(delay) AS max_delay
FROM (
    SELECT make_timestamp(epoch_us(received_at)) AS received,
           CASE WHEN regexp_full_match(time_stamp, '[0-9]{1,10}')
                THEN floor(epoch(received_at))::BIGINT - time_stamp::BIGINT END AS delay
    FROM decoded
)
GROUP BY ALL
