SELECT c.device_id, c.t AS checkout_time, v.referrer_host, c.second - v.second AS seconds_before
FROM (SELECT DISTINCT device_id, t, second FROM device_views WHERE collection = 'checkout') c
LEFT JOIN (FROM device_views WHERE referrer_host <> '' AND referrer_host IS DISTINCT FROM page_host) v
       ON v.device_id = c.device_id AND c.second - v.second BETWEEN 0 AND 604800
QUALIFY row_number() OVER (PARTITION BY c.device_id, c.t ORDER BY v.second DESC, v.referrer_host) = 1
