SELECT time_value AS transit_timestamp, station_complex, payment_method, fare_class_category,
    if(time_value IS NULL OR station_complex IS NULL OR payment_method IS NULL OR fare_class_category IS NULL,
        'null_key', 'duplicate') AS violation,
    count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM parsed_rows
WHERE resource = 'ridership' AND origin = 'feed'
GROUP BY ALL
HAVING violation = 'null_key' OR row_count > 1
