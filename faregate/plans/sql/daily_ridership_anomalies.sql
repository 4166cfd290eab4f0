SELECT station_complex, transit_date, ridership, usual, spread, (ridership - usual) / spread AS score
FROM (
    SELECT *, median(abs(ridership - usual)) OVER (PARTITION BY station_complex, isodow(transit_date)) AS spread
    FROM (
        SELECT *, median(ridership) OVER weekday AS usual, count(*) OVER weekday AS days
        FROM complex_days
        WHERE ridership IS NOT NULL
        WINDOW weekday AS (PARTITION BY station_complex, isodow(transit_date))
    )
)
WHERE days >= 5 AND spread > 0 AND abs(ridership - usual) > 6 * spread
