WITH days AS (
    SELECT product_id, event_date, count(*) AS views FROM archived_views WHERE product_id IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT d.*, coalesce(sum(p.views), 0)::BIGINT AS prior_views, (7 * d.views - prior_views) / 7 AS gain
    FROM days d
    LEFT JOIN days p ON p.product_id = d.product_id AND d.event_date - p.event_date BETWEEN 1 AND 7
    GROUP BY d.product_id, d.event_date, d.views
)
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY gain DESC, product_id) AS rank,
       product_id, views, prior_views, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
