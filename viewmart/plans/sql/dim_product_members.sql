SELECT product_id, false AS is_new FROM stored_products
UNION ALL
SELECT *, true FROM (SELECT product_id FROM product_views EXCEPT SELECT product_id FROM stored_products)
