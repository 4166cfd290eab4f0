WITH spans AS (
    SELECT station_complex, min(transit_date) AS first_day, (SELECT max(transit_date) FROM complex_days) AS last_day
    FROM complex_days
    GROUP BY station_complex
),
missing AS (
    SELECT *,
        transit_date - CAST(row_number() OVER (PARTITION BY station_complex ORDER BY transit_date) AS INTEGER) AS run
    FROM (
        SELECT *, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS transit_date FROM spans
    )
    ANTI JOIN complex_days USING (station_complex, transit_date)
)
SELECT station_complex, min(transit_date) AS first_missing, max(transit_date) AS last_missing,
    CAST(count(*) AS INTEGER) AS missing_days, bool_or(transit_date = last_day) AS ongoing
FROM missing
GROUP BY station_complex, run
