SELECT field_name, raw_value, count(*) AS row_count, typed_value
FROM (
    SELECT unnest(['historical', 'wifi_available', 'at_t', 'sprint', 't_mobile', 'verizon']) AS field_name,
        unnest(flag_texts) AS raw_value, unnest(flags) AS typed_value
    FROM parsed_rows
    WHERE resource = 'wifi' AND origin = 'feed'
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
