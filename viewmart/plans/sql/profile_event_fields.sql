WITH counts AS (
    SELECT field_name, value, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (option))::VARCHAR FROM product_views)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT field_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_rows,
       count(value) AS distinct_values, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts
GROUP BY field_name
