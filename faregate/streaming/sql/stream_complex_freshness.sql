SELECT station_complex, count(*) AS row_count, max(transit_timestamp) AS newest_timestamp,
    max(row_id) AS last_row_id, count(*) FILTER (delay > 24) AS late_rows, max(delay) AS max_delay_hours
FROM (
    SELECT *, max(transit_timestamp) OVER (PARTITION BY station_complex ORDER BY row_id) AS newest,
        (epoch_us(newest) - epoch_us(transit_timestamp)) / 3600e6 AS delay
    FROM typed_ridership
    WHERE origin = 'feed' AND station_complex IS NOT NULL AND transit_timestamp IS NOT NULL
)
GROUP BY station_complex
