SELECT year, month, day, hour, browser, os, count(*) AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month, day, hour) AS hour_share
FROM stored_hourly_facts
JOIN stored_dates d ON d.id = date_id
LEFT JOIN stored_agents a ON a.id = user_agent_id
WHERE hour BETWEEN 0 AND 23
GROUP BY year, month, day, hour, browser, os
