SELECT partition_no, offset_no, position::INT AS position, product_id,
       entry ->> 'option_label' AS option_label, entry ->> 'option_id' AS option_id,
       entry ->> 'value_label' AS value_label, entry ->> 'value_id' AS value_id
FROM (SELECT *, unnest(option) AS entry, generate_subscripts(option, 1) AS position FROM decoded)
