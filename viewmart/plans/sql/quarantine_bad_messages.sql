SELECT partition_no, offset_no,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty_payload'
            WHEN doc IS NULL THEN 'malformed_json'
            ELSE 'bad_local_time' END AS reason,
       octet_length(payload) AS payload_bytes
FROM streamed
WHERE t IS NULL
