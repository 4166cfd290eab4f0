SELECT CAST(transit_timestamp AS DATE) AS transit_date, carrier, available,
    count(DISTINCT station_complex) AS complex_count, sum(ridership) AS ridership
FROM stored_ridership
JOIN (
    SELECT station_complex, carrier, bool_or(flag) AS available
    FROM stored_wifi UNPIVOT INCLUDE NULLS (flag FOR carrier IN (att, sprint, t_mobile, verizon))
    GROUP BY ALL
) USING (station_complex)
GROUP BY ALL
