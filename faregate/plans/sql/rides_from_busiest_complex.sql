WITH RECURSIVE
complexes AS (
    SELECT station_complex, coalesce(sum(ridership), 0) AS ridership
    FROM stored_flags LEFT JOIN stored_ridership USING (station_complex)
    GROUP BY station_complex
),
reach (station_complex, rides) USING KEY (station_complex) AS (
    (SELECT station_complex, 0 FROM complexes ORDER BY ridership DESC, station_complex LIMIT 1)
    UNION ALL
    SELECT DISTINCT b.station_complex, rides + 1
    FROM reach JOIN complex_lines a USING (station_complex) JOIN complex_lines b USING (line_name)
    WHERE b.station_complex NOT IN (SELECT station_complex FROM recurring.reach)
)
SELECT station_complex, rides, ridership FROM complexes LEFT JOIN reach USING (station_complex)
