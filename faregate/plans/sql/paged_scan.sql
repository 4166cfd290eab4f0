SELECT pull_id, page_offset, position, page_offset + position AS seq, transit_timestamp, station_complex,
    payment_method, fare_class_category, ridership
FROM raw_records
SEMI JOIN (SELECT * FROM pull_steps WHERE outcome IS NULL) USING (resource, fetch_id)
WHERE resource = 'ridership' AND pull_id NOT IN (SELECT pull_id FROM pull_steps WHERE outcome = 'failed')
