SELECT s.station_complex, s.station_name, s.lines, count(r.station_complex) AS row_count,
    count(DISTINCT r.station_complex) AS complex_count, coalesce(sum(r.ridership), 0) AS ridership
FROM located_stations s
JOIN (SELECT * FROM distances WHERE distance_m <= 500) d USING (lon, lat)
LEFT JOIN located_ridership r ON r.lon = other_lon AND r.lat = other_lat
GROUP BY ALL
