SELECT CAST(transit_timestamp AS DATE) AS transit_date, station_complex, count(*) AS row_count,
    sum(ridership) AS ridership, sum(transfers) AS transfers, replaced
FROM (
    SELECT *, false AS replaced FROM flat_ridership
    WHERE transit_timestamp < TIMESTAMP '2024-01-01' OR transit_timestamp >= TIMESTAMP '2024-01-08'
    UNION ALL BY NAME
    SELECT *, true AS replaced FROM loaded_ridership
    WHERE origin = 'feed' AND transit_timestamp < TIMESTAMP '2024-01-08'
)
GROUP BY ALL
