WITH runs AS (
    SELECT row_id,
        if((row_number() OVER (ORDER BY row_id) - 1) // 1000 < (count(*) OVER () + 999) // 1000 // 2, 1, 2) AS run
    FROM ridership_feed
)
SELECT CAST(transit_timestamp AS DATE) AS transit_date, run, count(*) AS rows_stored, sum(ridership) AS ridership
FROM winning_ridership JOIN runs USING (row_id)
WHERE origin = 'feed' AND transit_timestamp >= TIMESTAMP '2024-01-01'
GROUP BY ALL
