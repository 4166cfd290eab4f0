SELECT station_complex, station_name, lines, CAST(row_number() OVER station AS INTEGER) AS version,
    wifi_available, att, sprint, t_mobile, verizon, issued_at AS valid_from, lead(issued_at) OVER station AS valid_to
FROM (
    SELECT *, [wifi_available, att, sprint, t_mobile, verizon] AS state
    FROM station_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY station_complex, station_name, lines ORDER BY issued_at NULLS FIRST
    )
)
WINDOW station AS (PARTITION BY station_complex, station_name, lines ORDER BY issued_at NULLS FIRST)
