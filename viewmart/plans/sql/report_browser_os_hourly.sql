SELECT 'pair' AS grain, event_date, hour, browser, os, count(*) AS views FROM labelled_views GROUP BY ALL
UNION ALL SELECT 'browser', event_date, hour, browser, NULL, count(*) FROM labelled_views GROUP BY ALL
UNION ALL SELECT 'os', event_date, hour, NULL, os, count(*) FROM labelled_views GROUP BY ALL
