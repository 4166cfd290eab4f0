SELECT transit_timestamp, station_complex, payment_method, fare_class_category, station_complex_id, borough,
    ridership, transfers, revision_id, inserted
FROM revised_ridership
WHERE revision_id IS NOT NULL
