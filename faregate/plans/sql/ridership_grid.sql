SELECT cells_per_degree, CAST(floor(lon * cells_per_degree) AS INTEGER) AS cell_x,
    CAST(floor(lat * cells_per_degree) AS INTEGER) AS cell_y,
    CAST(date_trunc('week', transit_timestamp) AS DATE) AS week_start,
    coalesce(sum(r.ridership), 0) AS ridership,
    coalesce(sum(r.ridership) FILTER (provider_available IS NOT TRUE), 0) AS uncovered_ridership
FROM (SELECT *, unnest([8, 32, 128]) AS cells_per_degree FROM located_ridership) r
LEFT JOIN stored_flags USING (station_complex)
GROUP BY ALL
