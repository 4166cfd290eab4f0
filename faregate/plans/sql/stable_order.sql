SELECT seq, seq // 1000 * 1000 AS page_offset, row_id, station_complex, station_name, lines
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS seq FROM wifi_feed)
