SELECT row_id, transit_timestamp, station_complex, payment_method, fare_class_category
FROM typed_ridership
ANTI JOIN stored_ridership USING (transit_timestamp, station_complex, payment_method, fare_class_category)
WHERE origin = 'feed' AND is_valid
