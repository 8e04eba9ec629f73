WITH taken AS (FROM archived WHERE product_id IS NOT NULL),
overall AS (SELECT product_id, count(*) / sum(count(*)) OVER () AS overall_share FROM taken GROUP BY product_id)
SELECT country_name, row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, product_id) AS rank,
       product_id, count(*) AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY country_name) / overall_share AS lift
FROM taken JOIN countries USING (domain) JOIN overall USING (product_id)
GROUP BY country_name, product_id, overall_share
QUALIFY rank <= 10
