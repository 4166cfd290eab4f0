SELECT line_name, transit_date, count(*) AS complex_count, sum(coalesce(ridership, 0)) AS ridership_served,
    sum(coalesce(ridership, 0) / line_count) AS ridership_shared
FROM complex_days
JOIN (SELECT *, count(*) OVER (PARTITION BY station_complex) AS line_count FROM complex_lines) USING (station_complex)
GROUP BY ALL
