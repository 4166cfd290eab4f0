SELECT fetch_id, position, time_value AS transit_timestamp, station_complex, payment_method, fare_class_category,
    numbers[1] AS ridership, page_records
FROM (
    SELECT *, count(*) OVER (PARTITION BY fetch_id) AS page_records
    FROM checked_rows
    WHERE resource = 'ridership' AND origin = 'pages' AND ridership IS NOT NULL
)
WHERE len(faults) = 0
