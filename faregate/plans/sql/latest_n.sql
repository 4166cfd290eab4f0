SELECT seq, seq // 10000 * 10000 AS page_offset, row_id, transit_timestamp
FROM (
    SELECT *, row_number() OVER (ORDER BY transit_timestamp DESC, row_id) - 1 AS seq
    FROM typed_ridership
    WHERE origin = 'feed' AND transit_timestamp IS NOT NULL
)
WHERE seq < 200000
