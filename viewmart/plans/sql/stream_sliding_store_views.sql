SELECT window_start, store_id, count(*) AS views, count(*) FILTER (collection = 'add_to_cart') AS cart_adds
FROM (
    SELECT store_id, collection, 900 * (floor(epoch(received_at) / 900)::BIGINT - unnest(range(4))) AS window_start
    FROM streamed_views
)
GROUP BY ALL
