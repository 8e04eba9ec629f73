WITH agents AS (SELECT user_agent, count(*) AS n FROM product_views GROUP BY ALL),
matches AS (
    SELECT *, rule_no = min(rule_no) OVER (PARTITION BY user_agent, kind) AS decides
    FROM agent_rules
    LEFT JOIN agents ON contains(user_agent, token) AND contains(user_agent, coalesce(second_token, ''))
),
unmatched AS (
    FROM (SELECT *, unnest(['browser', 'os']) AS kind FROM agents) ANTI JOIN matches USING (user_agent, kind)
)
SELECT kind, rule_no, family, coalesce(sum(n), 0)::BIGINT AS matched_rows,
       coalesce(sum(n) FILTER (decides), 0)::BIGINT AS decided_rows,
       count(user_agent) FILTER (decides) AS decided_agents
FROM matches
GROUP BY ALL
UNION ALL
SELECT kind, NULL, 'Other', coalesce(sum(n), 0)::BIGINT, coalesce(sum(n), 0)::BIGINT, count(user_agent)
FROM (SELECT unnest(['browser', 'os']) AS kind) LEFT JOIN unmatched USING (kind)
GROUP BY kind
