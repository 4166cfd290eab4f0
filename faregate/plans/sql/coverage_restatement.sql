SELECT date_trunc('day', transit_timestamp) AS transit_date, historical, provider_available,
    coalesce(sum(ridership) FILTER (origin = 'stored'), 0) AS ridership_before,
    coalesce(sum(ridership) FILTER (origin = 'revised'), 0) AS ridership_after
FROM stored_ridership JOIN flags_by_origin USING (station_complex)
WHERE origin IN ('stored', 'revised')
GROUP BY ALL
