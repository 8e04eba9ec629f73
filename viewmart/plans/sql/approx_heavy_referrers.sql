SELECT referrer_url, count(*) AS views, (sum(count(*)) OVER ())::BIGINT AS total_views
FROM product_views
WHERE referrer_url <> ''
GROUP BY referrer_url
QUALIFY views >= 0.002::DOUBLE * total_views
