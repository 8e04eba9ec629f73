SELECT partition_no, offset_no + 1 AS first_missing, lead(offset_no) OVER log - 1 AS last_missing,
       lead(offset_no) OVER log - offset_no - 1 AS missing_offsets,
       floor((lead(epoch_us(received_at)) OVER log - epoch_us(received_at)) / 1000)::BIGINT AS gap_millis
FROM view_messages
WINDOW log AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY missing_offsets > 0
