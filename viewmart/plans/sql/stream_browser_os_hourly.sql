SELECT event_date, hour, browser, os, count(*) AS views FROM labelled_stream GROUP BY ALL
