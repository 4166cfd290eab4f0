SELECT CAST(transit_timestamp AS DATE) AS transit_date, fate, count(*) AS row_count, sum(ridership) AS ridership
FROM (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN transit_timestamp < TIMESTAMP '2024-01-01' THEN 'before_cutoff'
        WHEN row_id NOT IN (SELECT row_id FROM winning_ridership WHERE origin = 'feed') THEN 'duplicate'
        WHEN station_complex NOT IN (SELECT station_complex FROM loaded_stations WHERE origin = 'feed') THEN 'unmatched'
        ELSE 'aggregated'
    END AS fate
    FROM typed_ridership
    WHERE origin = 'feed'
)
GROUP BY ALL
