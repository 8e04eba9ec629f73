SELECT string_split(piece, '=')[1] AS param_name,
       CASE WHEN contains(piece, '=') THEN piece[strpos(piece, '=') + 1:] END AS param_value,
       count(*) AS views, count(DISTINCT nullif(device_id, '')) AS devices
FROM (
    SELECT device_id,
           unnest(list_distinct(string_split(regexp_extract(current_url, '^[^?#]*\?([^#]*)', 1), '&'))) AS piece
    FROM product_views
)
WHERE piece <> ''
GROUP BY ALL
