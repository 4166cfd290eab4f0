WITH in_force AS (
    SELECT station_complex, transit_timestamp, att OR sprint OR t_mobile OR verizon AS served
    FROM (SELECT DISTINCT station_complex, transit_timestamp FROM stored_ridership)
    JOIN station_states USING (station_complex)
    WHERE issued_at IS NULL OR issued_at <= transit_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY station_complex, transit_timestamp, station_name, lines ORDER BY issued_at DESC NULLS LAST
    ) = 1
)
SELECT CAST(transit_timestamp AS DATE) AS transit_date, provider_available, count(*) AS row_count,
    sum(ridership) AS ridership
FROM stored_ridership
JOIN (SELECT station_complex, transit_timestamp, bool_or(served) AS provider_available FROM in_force GROUP BY ALL)
    USING (station_complex, transit_timestamp)
GROUP BY ALL
