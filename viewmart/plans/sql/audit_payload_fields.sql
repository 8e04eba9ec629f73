SELECT CASE WHEN json_type(doc, '$.api_version') = 'VARCHAR' THEN doc ->> 'api_version' END AS api_version,
       field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(field.type)
            ELSE 'number' END AS json_type,
       count(*) AS messages,
       field.key IN ('id', 'time_stamp', 'ip', 'user_agent', 'resolution', 'device_id', 'api_version',
                     'store_id', 'local_time', 'show_recommendation', 'current_url', 'referrer_url',
                     'email_address', 'collection', 'product_id', 'option') AS declared
FROM payloads, json_each(doc) AS field
GROUP BY ALL
