SELECT partition_no, make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS messages,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       count(*) - count(payload) AS null_payloads
FROM view_messages
GROUP BY ALL
