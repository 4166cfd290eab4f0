SELECT seq, 2500 + (seq - 2500) // 1000 * 1000 AS page_offset, row_id, transit_timestamp, station_complex,
    payment_method, fare_class_category, ridership
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS seq FROM ridership_feed)
WHERE seq >= 2500 AND page_offset < 20 * 1000
