SELECT date_trunc('day', transit_timestamp) AS transit_date, historical, provider_available,
    sum(ridership) AS ridership
FROM loaded_ridership JOIN stored_flags USING (station_complex)
WHERE origin = 'feed'
GROUP BY ALL
