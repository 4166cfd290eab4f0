SELECT station_complex, station_name, lines, nearest_complex, distance_m
FROM stored_wifi
LEFT JOIN (
    SELECT s.station_complex, s.station_name, s.lines, min(distance_m) AS distance_m,
        first(c.station_complex ORDER BY d.distance_m, c.station_complex) AS nearest_complex
    FROM located_stations s
    JOIN distances d USING (lon, lat)
    JOIN located_stations c ON c.lon = other_lon AND c.lat = other_lat
    WHERE d.distance_m <= 2000 AND c.station_complex <> s.station_complex
        AND true IN (c.att, c.sprint, c.t_mobile, c.verizon)
    GROUP BY ALL
) USING (station_complex, station_name, lines)
WHERE (true IN (att, sprint, t_mobile, verizon)) IS NOT TRUE
