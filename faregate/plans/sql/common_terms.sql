-- The terms that the jobs' SQL definitions share, in DuckDB's dialect. They are written to be
-- plainly right rather than fast.
WITH
responses AS (
    SELECT 'ridership' AS resource, * FROM ridership_pages
    UNION ALL
    SELECT 'wifi', * FROM wifi_pages
),
good_pages AS (
    SELECT resource, fetch_id, pull_id, page_offset, records, len(records) AS record_count
    FROM (
        SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS records
        FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM responses WHERE http_status = 200)
    )
    WHERE len(list_filter(records, lambda r: coalesce(json_type(r), 'NULL') <> 'OBJECT')) = 0
),
page_records AS (
    SELECT resource, fetch_id, pull_id, page_offset,
        CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS position, unnest(records) AS record
    FROM good_pages
),
-- When a record names a field twice, the last value counts.
record_fields AS (
    SELECT resource, fetch_id, position, field_name, arg_max_null(field_value, place) AS field_value
    FROM (
        SELECT resource, fetch_id, position,
            unnest(json_keys(record)) AS field_name,
            unnest(json_extract_string(record, '$.*')) AS field_value,
            generate_subscripts(json_keys(record), 1) AS place
        FROM page_records
    )
    GROUP BY ALL
),
declared_fields AS (
    SELECT 'ridership' AS resource, unnest([
        'transit_timestamp', 'transit_mode', 'station_complex_id', 'station_complex', 'borough', 'payment_method',
        'fare_class_category', 'ridership', 'transfers', 'latitude', 'longitude', 'georeference'
    ]) AS field_name
    UNION ALL
    SELECT 'wifi', unnest([
        'station_complex', 'station_name', 'lines', 'historical', 'borough', 'county', 'latitude', 'longitude',
        'wifi_available', 'at_t', 'sprint', 't_mobile', 'verizon', 'location', 'georeference'
    ])
),
raw_records AS (
    SELECT resource, fetch_id, pull_id, page_offset, position, coalesce(has_unknown_field, false) AS has_unknown_field,
        f['transit_timestamp'] AS transit_timestamp, f['transit_mode'] AS transit_mode,
        f['station_complex_id'] AS station_complex_id, f['station_complex'] AS station_complex,
        f['borough'] AS borough, f['payment_method'] AS payment_method,
        f['fare_class_category'] AS fare_class_category, f['ridership'] AS ridership, f['transfers'] AS transfers,
        f['latitude'] AS latitude, f['longitude'] AS longitude, f['georeference'] AS georeference,
        f['station_name'] AS station_name, f['lines'] AS lines, f['historical'] AS historical, f['county'] AS county,
        f['wifi_available'] AS wifi_available, f['at_t'] AS at_t, f['sprint'] AS sprint, f['t_mobile'] AS t_mobile,
        f['verizon'] AS verizon, f['location'] AS location
    FROM page_records
    LEFT JOIN (
        SELECT r.resource, fetch_id, position, map_from_entries(list((r.field_name, field_value))) AS f,
            bool_or(d.field_name IS NULL) AS has_unknown_field
        FROM record_fields r
        LEFT JOIN declared_fields d ON d.resource = r.resource AND d.field_name = r.field_name
        GROUP BY ALL
    ) USING (resource, fetch_id, position)
),
raw_rows AS NOT MATERIALIZED (
    SELECT 'ridership' AS resource, 'feed' AS origin, * FROM ridership_feed
    UNION ALL BY NAME SELECT 'wifi' AS resource, 'feed' AS origin, * FROM wifi_feed
    UNION ALL BY NAME SELECT 'ridership' AS resource, 'revisions' AS origin, * FROM ridership_revisions
    UNION ALL BY NAME SELECT 'wifi' AS resource, 'revisions' AS origin, * FROM wifi_revisions
    UNION ALL BY NAME SELECT 'pages' AS origin, * FROM raw_records
),
-- Each raw row beside its typed values, which are null where the text is not well formed.
parsed_rows AS NOT MATERIALIZED (
    SELECT *,
        TRY_CAST(regexp_extract(
            CASE WHEN ltrim(transit_timestamp, e' \t\r\n') NOT LIKE '0000%'
                THEN trim(transit_timestamp, e' \t\r\n') END,
            '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1
        ) AS TIMESTAMP) AS time_value,
        [ridership, transfers, latitude, longitude] AS number_texts,
        list_transform(number_texts, lambda t: CASE
            WHEN regexp_full_match(trim(t, e' \t\r\n'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE)
        END) AS numbers,
        [historical, wifi_available, at_t, sprint, t_mobile, verizon] AS flag_texts,
        list_transform(flag_texts, lambda t: CASE
            WHEN lower(trim(t, e' \t\r\n')) IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN true
            WHEN lower(trim(t, e' \t\r\n')) IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0')
                THEN false
        END) AS flags,
        TRY_CAST(nullif(georeference, 'null') AS JSON) AS point_json,
        CASE WHEN json_extract(point_json, '$.type') = '"Point"'
            AND regexp_full_match(json_extract(point_json, '$.coordinates'), '\[([-+.\deE]+,[-+.\deE]+)?\]')
            THEN TRY_CAST(json_extract(point_json, '$.coordinates') AS DOUBLE[])
        END AS coordinates
    FROM raw_rows
),
checked_rows AS NOT MATERIALIZED (
    SELECT *, len(faults) = 0 AND has_unknown_field IS NOT TRUE AS is_valid
    FROM (
        SELECT *, list_filter(list_concat(
            [('station_complex', station_complex, 'null_key', station_complex IS NULL),
             ('lines', lines, 'null_key', resource = 'wifi' AND lines IS NULL),
             ('transit_timestamp', transit_timestamp, 'null_key', resource = 'ridership' AND transit_timestamp IS NULL),
             ('payment_method', payment_method, 'null_key', resource = 'ridership' AND payment_method IS NULL),
             ('fare_class_category', fare_class_category, 'null_key',
                resource = 'ridership' AND fare_class_category IS NULL),
             ('transit_timestamp', transit_timestamp, 'bad_time', transit_timestamp IS NOT NULL AND time_value IS NULL),
             ('georeference', georeference, 'bad_point', georeference <> 'null' AND coordinates IS NULL)],
            list_transform(['ridership', 'transfers', 'latitude', 'longitude'], lambda name, i:
                (name, number_texts[i], 'bad_number', number_texts[i] IS NOT NULL AND numbers[i] IS NULL)),
            list_transform(['historical', 'wifi_available', 'at_t', 'sprint', 't_mobile', 'verizon'], lambda name, i:
                (name, flag_texts[i], 'bad_flag', flag_texts[i] IS NOT NULL AND flags[i] IS NULL))
        ), lambda fault: fault[4]) AS faults
        FROM parsed_rows
    )
),
typed_ridership AS NOT MATERIALIZED (
    SELECT origin, is_valid, row_id, created_at, revision_id, fetch_id, position, pull_id, page_offset,
        time_value AS transit_timestamp, transit_mode, station_complex_id, station_complex, borough, payment_method,
        fare_class_category, numbers[1] AS ridership, numbers[2] AS transfers, numbers[3] AS latitude,
        numbers[4] AS longitude, coordinates[1] AS geo_lon, coordinates[2] AS geo_lat, len(coordinates) = 0 AS geo_empty
    FROM checked_rows
    WHERE resource = 'ridership'
),
typed_stations AS NOT MATERIALIZED (
    SELECT origin, is_valid, row_id, revision_id, issued_at, fetch_id, position,
        station_complex, coalesce(station_name, station_complex) AS station_name, lines, flags[1] AS historical,
        borough, county, numbers[3] AS latitude, numbers[4] AS longitude, flags[2] AS wifi_available, flags[3] AS att,
        flags[4] AS sprint, flags[5] AS t_mobile, flags[6] AS verizon, nullif(location, 'null') AS location,
        coordinates[1] AS geo_lon, coordinates[2] AS geo_lat, coalesce(len(coordinates), 0) = 0 AS geo_empty
    FROM checked_rows
    WHERE resource = 'wifi'
),
-- The first valid row of each key in a feed or in pages, and the newest among revisions.
winning_ridership AS NOT MATERIALIZED (
    SELECT * FROM typed_ridership
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY origin, transit_timestamp, station_complex, payment_method, fare_class_category
        ORDER BY row_id, fetch_id, position, revision_id DESC
    ) = 1
),
winning_stations AS NOT MATERIALIZED (
    SELECT * FROM typed_stations
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY origin, station_complex, station_name, lines ORDER BY row_id, fetch_id, position, revision_id DESC
    ) = 1
),
loaded_ridership AS NOT MATERIALIZED (
    SELECT * EXCLUDE (is_valid, row_id, created_at, revision_id, fetch_id, position, pull_id, page_offset)
    FROM winning_ridership
    WHERE transit_timestamp >= TIMESTAMP '2024-01-01'
),
loaded_stations AS NOT MATERIALIZED (
    SELECT * EXCLUDE (is_valid, row_id, revision_id, issued_at, fetch_id, position) FROM winning_stations
),
flat_ridership AS NOT MATERIALIZED (
    SELECT * EXCLUDE (georeference), georeference.coordinates[1] AS geo_lon, georeference.coordinates[2] AS geo_lat,
        len(georeference.coordinates) = 0 AS geo_empty
    FROM stored_ridership
),
flat_stations AS (
    SELECT * EXCLUDE (georeference), georeference.coordinates[1] AS geo_lon, georeference.coordinates[2] AS geo_lat,
        len(georeference.coordinates) = 0 AS geo_empty
    FROM stored_wifi
),
revised_ridership AS (
    SELECT transit_timestamp, s.transit_mode, s.station_complex_id, station_complex, s.borough, payment_method,
        fare_class_category, if(r.is_valid, r.ridership, s.ridership) AS ridership,
        if(r.is_valid, r.transfers, s.transfers) AS transfers, s.latitude, s.longitude, s.geo_lon, s.geo_lat,
        s.geo_empty, r.revision_id, s.station_complex IS NULL AS inserted
    FROM flat_ridership s
    FULL JOIN (SELECT * FROM winning_ridership WHERE origin = 'revisions') r
        USING (transit_timestamp, station_complex, payment_method, fare_class_category)
),
revised_stations AS (
    SELECT station_complex, station_name, lines, s.historical, s.borough, s.county, s.latitude, s.longitude,
        if(r.is_valid, r.wifi_available, s.wifi_available) AS wifi_available, if(r.is_valid, r.att, s.att) AS att,
        if(r.is_valid, r.sprint, s.sprint) AS sprint, if(r.is_valid, r.t_mobile, s.t_mobile) AS t_mobile,
        if(r.is_valid, r.verizon, s.verizon) AS verizon, s.location, s.geo_lon, s.geo_lat, s.geo_empty, r.revision_id
    FROM flat_stations s
    FULL JOIN (SELECT * FROM winning_stations WHERE origin = 'revisions') r USING (station_complex, station_name, lines)
),
-- Each station's stored state, then its newest valid revision at each instant.
station_states AS (
    SELECT station_complex, station_name, lines, wifi_available, att, sprint, t_mobile, verizon, issued_at
    FROM typed_stations
    WHERE origin = 'revisions' AND is_valid
    QUALIFY row_number() OVER (
        PARTITION BY station_complex, station_name, lines, issued_at ORDER BY revision_id DESC
    ) = 1
    UNION ALL
    SELECT station_complex, station_name, lines, wifi_available, att, sprint, t_mobile, verizon, NULL FROM stored_wifi
),
-- Each complex's flags by the stations they come from: stored, revised, feed or pages.
flags_by_origin AS NOT MATERIALIZED (
    SELECT origin, station_complex, bool_or(historical) AS historical,
        bool_or(att OR sprint OR t_mobile OR verizon) AS provider_available
    FROM (
        SELECT 'stored' AS origin, * FROM flat_stations
        UNION ALL BY NAME SELECT 'revised' AS origin, * FROM revised_stations
        UNION ALL BY NAME SELECT * FROM loaded_stations
    )
    GROUP BY origin, station_complex
),
stored_flags AS (
    SELECT * EXCLUDE (origin) FROM flags_by_origin WHERE origin = 'stored'
),
daily_of_loads AS NOT MATERIALIZED (
    SELECT origin, date_trunc('day', transit_timestamp) AS transit_date, historical, provider_available,
        sum(ridership) AS ridership
    FROM loaded_ridership JOIN flags_by_origin USING (origin, station_complex)
    GROUP BY ALL
),
complex_days AS (
    SELECT station_complex, CAST(transit_timestamp AS DATE) AS transit_date, sum(ridership) AS ridership
    FROM stored_ridership
    GROUP BY ALL
),
complex_hours AS (
    SELECT station_complex, CAST(transit_timestamp AS DATE) AS transit_date,
        CAST(hour(transit_timestamp) AS INTEGER) AS hour_of_day, count(*) AS row_count, sum(ridership) AS ridership
    FROM stored_ridership
    GROUP BY ALL
),
complex_lines AS (
    SELECT DISTINCT station_complex, trim(piece, ' ') AS line_name
    FROM (SELECT station_complex, unnest(string_split(lines, ',')) AS piece FROM stored_wifi)
    WHERE trim(piece, ' ') <> ''
),
located_stations AS (
    SELECT *, georeference.coordinates[1] AS lon, georeference.coordinates[2] AS lat
    FROM stored_wifi
    WHERE len(georeference.coordinates) = 2 AND abs(lon) <= 180 AND abs(lat) <= 90
),
located_ridership AS (
    SELECT *, georeference.coordinates[1] AS lon, georeference.coordinates[2] AS lat
    FROM stored_ridership
    WHERE len(georeference.coordinates) = 2 AND abs(lon) <= 180 AND abs(lat) <= 90
),
-- The great-circle metres from every station position to every other known position.
distances AS (
    SELECT a.lon, a.lat, b.lon AS other_lon, b.lat AS other_lat,
        2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM (SELECT DISTINCT lon, lat FROM located_stations) a,
        (SELECT lon, lat FROM located_stations UNION SELECT lon, lat FROM located_ridership) b
),
-- Every offset that a pull arrives at, with its latest response and the reason to stop there, if any.
pull_steps AS (
    WITH RECURSIVE
    latest AS (
        SELECT r.resource, r.pull_id, r.page_offset, r.fetch_id, g.record_count
        FROM responses r LEFT JOIN good_pages g USING (resource, fetch_id)
        QUALIFY r.fetch_id = max(r.fetch_id) OVER (PARTITION BY r.resource, r.pull_id, r.page_offset)
    ),
    walk AS (
        SELECT pull_id, resource, page_size, CAST(max_pages AS BIGINT) * page_size AS bound, start_offset AS page_offset
        FROM pulls
        UNION ALL
        SELECT pull_id, resource, page_size, bound, page_offset + page_size
        FROM walk JOIN latest USING (resource, pull_id, page_offset)
        WHERE page_size >= 1 AND (page_offset < bound) IS NOT FALSE AND record_count > 0
    )
    SELECT pull_id, resource, page_offset, fetch_id, record_count,
        CASE
            WHEN page_size < 1 THEN 'failed'
            WHEN page_offset >= bound THEN 'capped'
            WHEN record_count IS NULL THEN 'failed'
            WHEN record_count = 0 THEN 'complete'
        END AS outcome
    FROM walk LEFT JOIN latest USING (resource, pull_id, page_offset)
)
