WITH transformed AS (
    SELECT * REPLACE (coalesce(station_name, station_complex) AS station_name),
        CASE
            WHEN len(coordinates) = 2 THEN coordinates
            WHEN numbers[4] IS NOT NULL AND numbers[3] IS NOT NULL THEN [numbers[4], numbers[3]]
        END AS point
    FROM checked_rows
    WHERE resource = 'wifi' AND origin = 'pages' AND wifi_available IS NOT NULL AND len(faults) = 0
)
SELECT station_complex, station_name, lines, flags[1] AS historical, borough, county, numbers[3] AS latitude,
    numbers[4] AS longitude, flags[2] AS wifi_available, flags[3] AS att, flags[4] AS sprint, flags[5] AS t_mobile,
    flags[6] AS verizon, nullif(location, 'null') AS location, point[1] AS geo_lon, point[2] AS geo_lat,
    point IS NULL AS geo_empty
FROM transformed
QUALIFY row_number() OVER (PARTITION BY station_complex, station_name, lines ORDER BY fetch_id, position) = 1
