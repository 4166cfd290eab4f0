SELECT pull_id, CAST(sum(records) AS BIGINT) AS record_count, count(*) AS key_count,
    count(offsets[2]) AS overlap_keys, min(offsets[2]) AS first_overlap_offset
FROM (
    SELECT pull_id, count(*) AS records, list_sort(list(DISTINCT page_offset)) AS offsets
    FROM typed_ridership
    WHERE origin = 'pages' AND is_valid AND fetch_id IN (
        SELECT max(fetch_id) FROM good_pages WHERE resource = 'ridership' GROUP BY pull_id, page_offset
    )
    GROUP BY pull_id, transit_timestamp, station_complex, payment_method, fare_class_category
)
GROUP BY pull_id
