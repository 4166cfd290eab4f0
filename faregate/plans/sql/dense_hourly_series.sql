SELECT station_complex, transit_date + to_hours(hour_of_day) AS hour_start, coalesce(h.row_count, 0) AS row_count,
    if(h.row_count IS NULL, 0, ridership) AS ridership
FROM (SELECT station_complex, transit_date, unnest(range(24)) AS hour_of_day FROM complex_days)
LEFT JOIN complex_hours h USING (station_complex, transit_date, hour_of_day)
