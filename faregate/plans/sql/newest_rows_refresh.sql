WITH newest AS (
    SELECT * FROM typed_ridership
    WHERE origin = 'feed' AND transit_timestamp >= TIMESTAMP '2024-01-01'
    ORDER BY transit_timestamp DESC, row_id
    LIMIT 100000
),
kept AS (
    SELECT * FROM newest
    WHERE is_valid
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY transit_timestamp, station_complex, payment_method, fare_class_category
    )
)
SELECT date_trunc('day', transit_timestamp) AS transit_date, historical, provider_available,
    sum(ridership) AS ridership
FROM kept JOIN flags_by_origin USING (origin, station_complex)
GROUP BY ALL
