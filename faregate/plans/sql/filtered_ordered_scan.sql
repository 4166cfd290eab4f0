SELECT seq, seq // 10000 * 10000 AS page_offset, row_id, transit_timestamp, station_complex, payment_method,
    fare_class_category, ridership
FROM (
    SELECT *, row_number() OVER (ORDER BY time_value DESC, row_id) - 1 AS seq
    FROM parsed_rows
    WHERE resource = 'ridership' AND origin = 'feed' AND time_value >= TIMESTAMP '2024-01-01'
)
