SELECT station_complex, d.transit_date, d.ridership, CAST(count(*) AS INTEGER) AS days_in_window,
    avg(w.ridership) AS mean_7d, max(a.ridership) AS week_ago, d.ridership / nullif(week_ago, 0) AS week_ratio
FROM complex_days d
LEFT JOIN (SELECT * REPLACE (transit_date + 7 AS transit_date) FROM complex_days) a
    USING (station_complex, transit_date)
JOIN complex_days w USING (station_complex)
WHERE d.ridership IS NOT NULL AND w.ridership IS NOT NULL AND d.transit_date - w.transit_date BETWEEN 0 AND 6
GROUP BY station_complex, d.transit_date, d.ridership
