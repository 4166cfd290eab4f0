WITH records AS (
    SELECT * FROM typed_ridership WHERE origin = 'pages'
),
refusals AS (
    SELECT pull_id, min(fetch_id) AS refused_fetch_id, arg_min(page_offset, fetch_id) AS resume_offset
    FROM records
    WHERE NOT is_valid
    GROUP BY pull_id
),
committed AS (
    SELECT pull_id, fetch_id
    FROM good_pages LEFT JOIN refusals USING (pull_id)
    WHERE resource = 'ridership' AND (fetch_id < refused_fetch_id) IS NOT FALSE
),
kept AS (
    SELECT pull_id, ridership
    FROM records SEMI JOIN committed USING (fetch_id)
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, transit_timestamp, station_complex, payment_method, fare_class_category
        ORDER BY fetch_id, position
    ) = 1
)
SELECT p.pull_id,
    (SELECT count(*) FROM committed c WHERE c.pull_id = p.pull_id) AS pages_committed,
    (SELECT count(*) FROM kept k WHERE k.pull_id = p.pull_id) AS rows_stored,
    (SELECT sum(ridership) FROM kept k WHERE k.pull_id = p.pull_id) AS ridership,
    refused_fetch_id, resume_offset
FROM (SELECT DISTINCT pull_id FROM ridership_pages) p LEFT JOIN refusals USING (pull_id)
