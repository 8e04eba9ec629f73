SELECT store_id, false AS is_new FROM stored_stores
UNION ALL
SELECT *, true FROM (SELECT store_id FROM product_views EXCEPT SELECT store_id FROM stored_stores)
