SELECT field_name, raw_value, count(*) AS row_count, typed_value
FROM (
    SELECT unnest(['ridership', 'transfers', 'latitude', 'longitude']) AS field_name,
        unnest(number_texts) AS raw_value, unnest(numbers) AS typed_value
    FROM parsed_rows
    WHERE resource = 'ridership' AND origin = 'feed'
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
