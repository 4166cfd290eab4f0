WITH shares AS (
    SELECT *, ridership / nullif(sum(ridership) OVER (PARTITION BY station_complex, week_start), 0) AS rider_share
    FROM (
        SELECT station_complex, CAST(date_trunc('week', transit_timestamp) AS DATE) AS week_start, payment_method,
            coalesce(sum(ridership), 0) AS ridership
        FROM stored_ridership
        GROUP BY ALL
    )
)
SELECT s.*, p.rider_share AS previous_share
FROM shares s
LEFT JOIN shares p
    ON p.station_complex = s.station_complex AND p.payment_method = s.payment_method AND p.week_start = s.week_start - 7
