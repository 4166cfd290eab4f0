SELECT station_complex, CAST(weekday AS INTEGER) AS weekday, hour_of_day, day_count,
    sum(coalesce(ridership, 0)) / day_count AS mean_ridership, max(coalesce(ridership, 0)) AS max_ridership
FROM (SELECT *, isodow(transit_date) AS weekday FROM complex_hours)
JOIN (SELECT station_complex, isodow(transit_date) AS weekday, count(*) AS day_count FROM complex_days GROUP BY ALL)
    USING (station_complex, weekday)
GROUP BY station_complex, weekday, hour_of_day, day_count
