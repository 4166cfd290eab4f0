WITH RECURSIVE
links AS (
    SELECT DISTINCT a.station_complex AS member, b.station_complex AS neighbour
    FROM located_stations a
    JOIN distances USING (lon, lat)
    JOIN located_stations b ON b.lon = other_lon AND b.lat = other_lat
    WHERE distance_m <= 500
),
reach AS (
    SELECT station_complex, station_complex AS member FROM stored_wifi
    UNION
    SELECT station_complex, neighbour FROM reach JOIN links USING (member)
)
SELECT r.station_complex, min(member) AS cluster_name, count(*) AS cluster_size,
    bool_or(provider_available IS TRUE) AS cluster_covered
FROM reach r JOIN stored_flags f ON f.station_complex = member
GROUP BY r.station_complex
