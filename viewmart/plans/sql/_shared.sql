-- The terms that the statements share.
WITH
countries AS (
    SELECT DISTINCT string_split(tld, '.')[2] AS domain, country AS country_name FROM country_tlds
),
-- Every message, with `doc` set if its payload is one JSON object.
payloads AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM view_messages)
),
decoded AS (
    SELECT partition_no, offset_no, received_at, payload, doc,
           doc ->> 'id' AS id, doc ->> 'time_stamp' AS time_stamp, doc ->> 'ip' AS ip,
           doc ->> 'user_agent' AS user_agent, doc ->> 'resolution' AS resolution,
           doc ->> 'device_id' AS device_id, doc ->> 'api_version' AS api_version,
           CASE WHEN regexp_full_match(doc ->> 'store_id', '-?[0-9]+')
                THEN try_cast(doc ->> 'store_id' AS BIGINT) END AS store_id,
           doc ->> 'local_time' AS local_time, doc ->> 'show_recommendation' AS show_recommendation,
           doc ->> 'current_url' AS current_url, doc ->> 'referrer_url' AS referrer_url,
           doc ->> 'email_address' AS email_address, doc ->> 'collection' AS collection,
           doc ->> 'product_id' AS product_id,
           CASE WHEN json_type(doc, '$.option') = 'ARRAY'
                 AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.option[*]'))
                THEN json_extract(doc, '$.option[*]') END AS option
    FROM payloads
),
-- Archived events and decoded messages with their hosts and their time `t`, null if not valid.
archived AS (
    SELECT *, string_split(current_url, '/')[3] AS page_host,
           string_split(page_host, '.')[-1] AS domain,
           string_split(referrer_url, '/')[3] AS referrer_host,
           CASE WHEN regexp_full_match(local_time, '\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d')
                 AND local_time NOT LIKE '0000%'
                THEN try_strptime(local_time, '%Y-%m-%d %H:%M:%S') END AS t,
           t::DATE AS event_date, hour(t)::INT AS hour, epoch(t)::BIGINT AS second
    FROM product_views
),
streamed AS (
    SELECT *, string_split(string_split(current_url, '/')[3], '.')[-1] AS domain,
           string_split(referrer_url, '/')[3] AS referrer_host,
           CASE WHEN regexp_full_match(local_time, '\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d')
                 AND local_time NOT LIKE '0000%'
                THEN try_strptime(local_time, '%Y-%m-%d %H:%M:%S') END AS t,
           t::DATE AS event_date, hour(t)::INT AS hour, epoch(t)::BIGINT AS second
    FROM decoded
),
archived_views AS (SELECT * FROM archived WHERE t IS NOT NULL),
streamed_views AS (SELECT * FROM streamed WHERE t IS NOT NULL),
device_views AS (SELECT * FROM archived_views WHERE device_id <> ''),
-- The same with `browser` and `os`.
archived_agents AS (
    SELECT user_agent,
           coalesce(arg_min(family, rule_no) FILTER (kind = 'browser'), 'Other') AS browser,
           coalesce(arg_min(family, rule_no) FILTER (kind = 'os'), 'Other') AS os
    FROM (SELECT DISTINCT user_agent FROM product_views)
    LEFT JOIN agent_rules ON contains(user_agent, token) AND contains(user_agent, coalesce(second_token, ''))
    GROUP BY user_agent
),
streamed_agents AS (
    SELECT user_agent,
           coalesce(arg_min(family, rule_no) FILTER (kind = 'browser'), 'Other') AS browser,
           coalesce(arg_min(family, rule_no) FILTER (kind = 'os'), 'Other') AS os
    FROM (SELECT DISTINCT user_agent FROM decoded)
    LEFT JOIN agent_rules ON contains(user_agent, token) AND contains(user_agent, coalesce(second_token, ''))
    GROUP BY user_agent
),
labelled AS (
    SELECT e.*, browser, os FROM archived e JOIN archived_agents a ON a.user_agent IS NOT DISTINCT FROM e.user_agent
),
labelled_views AS (SELECT * FROM labelled WHERE t IS NOT NULL),
labelled_stream AS (
    SELECT v.*, browser, os FROM streamed_views v JOIN streamed_agents a ON a.user_agent IS NOT DISTINCT FROM v.user_agent
),
-- Views numbered by their device's session.
session_views AS (
    SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY second) AS session
    FROM (
        SELECT *, CASE WHEN second - lag(second) OVER (PARTITION BY device_id ORDER BY second) <= 1800
                       THEN 0 ELSE 1 END AS opens
        FROM device_views
    )
),
product_moves AS (
    SELECT from_product, to_product, count(*) AS moves
    FROM (
        SELECT product_id AS from_product, lead(product_id) OVER steps AS to_product,
               lead(second) OVER steps - second AS gap
        FROM device_views
        WHERE product_id IS NOT NULL
        WINDOW steps AS (PARTITION BY device_id ORDER BY second, product_id)
    )
    WHERE from_product <> to_product AND gap <= 1800
    GROUP BY ALL
),
-- The date and country dimensions after loading the archived views.
view_days AS (
    SELECT DISTINCT year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS day FROM archived_views
),
date_slots AS (
    SELECT year, month, day, hour, false AS is_new FROM stored_dates
    UNION ALL
    SELECT *, unnest(range(25))::INT, true FROM (FROM view_days EXCEPT SELECT year, month, day FROM stored_dates)
),
known_countries AS (SELECT domain, country_name FROM stored_countries UNION FROM countries)
