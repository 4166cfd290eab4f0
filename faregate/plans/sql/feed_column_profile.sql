WITH frequencies AS (
    SELECT resource, field_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (row_id, created_at) FROM (
        SELECT 'ridership' AS resource, * FROM ridership_feed
        UNION ALL BY NAME
        SELECT 'wifi' AS resource, * FROM wifi_feed
    )) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (resource))))
    GROUP BY ALL
)
SELECT resource || '_feed' AS source_table, field_name AS column_name,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
    coalesce(max(n) FILTER (value = ''), 0) AS empty_count,
    count(value) AS distinct_count,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM declared_fields LEFT JOIN frequencies USING (resource, field_name)
GROUP BY resource, field_name
