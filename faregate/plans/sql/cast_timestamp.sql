SELECT 'transit_timestamp' AS field_name, transit_timestamp AS raw_value, count(*) AS row_count,
    time_value AS typed_value
FROM parsed_rows
WHERE resource = 'ridership' AND origin = 'feed' AND transit_timestamp IS NOT NULL
GROUP BY ALL
