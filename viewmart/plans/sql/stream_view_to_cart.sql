SELECT v.partition_no AS view_partition, v.offset_no AS view_offset, c.partition_no AS cart_partition,
       c.offset_no AS cart_offset, device_id, product_id, c.second - v.second AS seconds_to_cart
FROM streamed_views v JOIN streamed_views c USING (device_id, product_id)
WHERE v.collection = 'view_product_detail' AND c.collection = 'add_to_cart' AND device_id <> ''
  AND seconds_to_cart BETWEEN 0 AND 1800
