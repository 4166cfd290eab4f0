SELECT row_id, station_complex, coalesce(station_name, station_complex) AS station_name, lines FROM wifi_feed
