SELECT id, local_time, device_id, product_id, copies,
       coalesce(id <> '', false) AND count(*) OVER (PARTITION BY id) > 1 AS id_conflict
FROM (SELECT *, count(*) AS copies FROM product_views GROUP BY ALL)
