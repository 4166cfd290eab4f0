WITH RECURSIVE
pairs AS (
    SELECT station_complex AS name, station_complex_id AS code FROM stored_ridership
    UNION
    SELECT station_complex, station_complex_id FROM ridership_feed WHERE station_complex IS NOT NULL
),
reach AS (
    SELECT name AS station_complex, name FROM pairs
    UNION
    SELECT station_complex, b.name FROM reach JOIN pairs a USING (name) JOIN pairs b USING (code)
)
SELECT station_complex, min(name) AS group_name, count(DISTINCT name) AS name_count, count(DISTINCT code) AS code_count
FROM reach JOIN pairs USING (name)
GROUP BY station_complex
