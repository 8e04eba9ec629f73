WITH RECURSIVE
uses AS (
    SELECT DISTINCT device_id, nullif(lower(trim(email_address, ' ')), '') AS address
    FROM product_views WHERE device_id <> ''
),
reachable(origin, address) AS (
    SELECT min(device_id), address FROM uses WHERE address IS NOT NULL GROUP BY address
    UNION
    SELECT origin, b.address FROM reachable JOIN uses a USING (address) JOIN uses b USING (device_id)
    WHERE b.address IS NOT NULL
),
visitors AS (
    SELECT device_id, coalesce(min(origin), device_id) AS visitor_id
    FROM uses LEFT JOIN reachable USING (address)
    GROUP BY device_id
)
SELECT DISTINCT device_id, visitor_id, count(DISTINCT device_id) OVER (PARTITION BY visitor_id) AS devices,
       count(DISTINCT address) OVER (PARTITION BY visitor_id) AS addresses
FROM visitors JOIN uses USING (device_id)
