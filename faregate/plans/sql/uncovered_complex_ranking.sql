SELECT borough,
    CAST(row_number() OVER (PARTITION BY borough ORDER BY ridership DESC, station_complex) AS INTEGER) AS place,
    station_complex, historical, provider_available, ridership
FROM (SELECT borough, station_complex, coalesce(sum(ridership), 0) AS ridership FROM stored_ridership GROUP BY ALL)
JOIN stored_flags USING (station_complex)
WHERE borough <> '' AND provider_available IS NOT TRUE
QUALIFY place <= 5
