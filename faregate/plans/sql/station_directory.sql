SELECT station_complex_id,
    any_value(station_complex ORDER BY transit_timestamp DESC, station_complex) AS station_complex,
    any_value(borough ORDER BY transit_timestamp DESC, borough) AS borough,
    any_value(transit_mode ORDER BY transit_timestamp DESC, transit_mode) AS transit_mode,
    min(transit_timestamp) AS first_seen, max(transit_timestamp) AS last_seen,
    count(DISTINCT station_complex) AS name_count, sum(ridership) AS ridership
FROM stored_ridership
WHERE station_complex_id IS NOT NULL
GROUP BY station_complex_id
