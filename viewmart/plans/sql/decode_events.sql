SELECT partition_no, offset_no, doc IS NOT NULL AS is_object,
       * EXCLUDE (partition_no, offset_no, received_at, payload, doc, option),
       len(option)::INT AS option_count
FROM decoded
