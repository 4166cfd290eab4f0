SELECT station_complex,
    count(*) FILTER (kind = 'other stop') AS other_stop_rows,
    count(*) FILTER (kind = 'recount') AS recount_rows,
    count(*) FILTER (kind = 'copy') AS copy_rows,
    coalesce(sum(ridership) FILTER (kind = 'other stop'), 0) AS other_stop_ridership
FROM (
    SELECT station_complex, d.ridership, CASE
        WHEN d.transit_mode IS DISTINCT FROM k.transit_mode
            OR d.station_complex_id IS DISTINCT FROM k.station_complex_id THEN 'other stop'
        WHEN d.ridership IS DISTINCT FROM k.ridership OR d.transfers IS DISTINCT FROM k.transfers THEN 'recount'
        ELSE 'copy'
    END AS kind
    FROM typed_ridership d
    JOIN winning_ridership k USING (origin, transit_timestamp, station_complex, payment_method, fare_class_category)
    WHERE origin = 'feed' AND d.is_valid AND d.row_id <> k.row_id
)
GROUP BY station_complex
