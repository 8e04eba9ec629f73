WITH RECURSIVE
clicks AS (
    SELECT regexp_extract(current_url, '^[^?#]*') AS page, regexp_extract(referrer_url, '^[^?#]*') AS from_page,
           referrer_host <> '' AND referrer_host NOT IN (SELECT page_host FROM archived WHERE page_host IS NOT NULL)
               AS lands
    FROM archived
    WHERE page <> ''
),
reached(page, depth) USING KEY (page) AS (
    SELECT DISTINCT page, 0 FROM clicks WHERE lands
    UNION ALL
    SELECT DISTINCT c.page, depth + 1
    FROM reached r JOIN clicks c ON c.from_page = r.page
    WHERE c.page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, count(*) AS views, depth FROM clicks LEFT JOIN reached USING (page) GROUP BY page, depth
