SELECT station_complex, CASE
    WHEN x IS NULL OR y IS NULL OR len(georeference.coordinates) <> 2 THEN 'no_point'
    WHEN latitude IS NULL OR longitude IS NULL THEN 'no_columns'
    WHEN abs(y) > 90 OR abs(latitude) > 90 OR abs(x) > 180 OR abs(longitude) > 180 THEN 'out_of_range'
    WHEN abs(x - longitude) <= 0.001 AND abs(y - latitude) <= 0.001 THEN 'agrees'
    WHEN abs(y - longitude) <= 0.001 AND abs(x - latitude) <= 0.001 THEN 'swapped'
    ELSE 'displaced'
END AS status, count(*) AS row_count
FROM (SELECT *, georeference.coordinates[1] AS x, georeference.coordinates[2] AS y FROM stored_ridership)
GROUP BY ALL
