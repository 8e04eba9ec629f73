SELECT os, browser, false AS is_new FROM stored_agents
UNION ALL
SELECT *, true FROM (SELECT os, browser FROM archived_agents EXCEPT SELECT os, browser FROM stored_agents)
