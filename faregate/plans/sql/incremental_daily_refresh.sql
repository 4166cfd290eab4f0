SELECT *, transit_date IN (
    SELECT date_trunc('day', transit_timestamp) FROM revised_ridership WHERE revision_id IS NOT NULL
) AS refreshed
FROM (
    SELECT date_trunc('day', transit_timestamp) AS transit_date, historical, provider_available,
        sum(ridership) AS ridership
    FROM revised_ridership JOIN stored_flags USING (station_complex)
    GROUP BY ALL
)
