SELECT CAST(transit_date AS TIMESTAMP) AS transit_date, historical, provider_available, sum(ridership) AS ridership
FROM complex_days JOIN stored_flags USING (station_complex)
GROUP BY ALL
