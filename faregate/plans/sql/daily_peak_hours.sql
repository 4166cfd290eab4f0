SELECT station_complex, transit_date, first(hour_of_day ORDER BY ridership DESC, hour_of_day) AS peak_hour,
    max(ridership) AS peak_ridership, sum(ridership) AS day_ridership,
    peak_ridership / nullif(day_ridership, 0) AS peak_share
FROM complex_hours
WHERE ridership IS NOT NULL
GROUP BY station_complex, transit_date
