SELECT fetch_id, position, station_complex, borough, coalesce(county, first_county) AS county
FROM raw_records
LEFT JOIN (SELECT resource, fetch_id, borough, arg_min(county, position) AS first_county FROM raw_records GROUP BY ALL)
    USING (resource, fetch_id, borough)
WHERE resource = 'wifi'
