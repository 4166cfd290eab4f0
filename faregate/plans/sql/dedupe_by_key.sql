SELECT row_id, transit_timestamp, station_complex, payment_method, fare_class_category, ridership
FROM winning_ridership
WHERE origin = 'feed'
