SELECT product_id, event_date, hour, count(*) AS views FROM streamed_views WHERE product_id IS NOT NULL GROUP BY ALL
