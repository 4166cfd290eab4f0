SELECT * FROM flat_ridership
UNION ALL BY NAME
SELECT * EXCLUDE (origin)
FROM loaded_ridership
ANTI JOIN stored_ridership USING (transit_timestamp, station_complex, payment_method, fare_class_category)
WHERE origin = 'feed'
