SELECT station_complex, 'ridership' AS found_in, count(*) AS row_count, sum(ridership) AS ridership,
    min(transit_timestamp) AS first_seen, max(transit_timestamp) AS last_seen
FROM stored_ridership ANTI JOIN stored_wifi USING (station_complex)
GROUP BY station_complex
UNION ALL
SELECT station_complex, 'wifi', count(*), NULL, NULL, NULL
FROM stored_wifi ANTI JOIN stored_ridership USING (station_complex)
GROUP BY station_complex
