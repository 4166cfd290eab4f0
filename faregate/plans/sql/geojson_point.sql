SELECT row_id, georeference, coordinates[1] AS geo_lon, coordinates[2] AS geo_lat, len(coordinates) = 0 AS geo_empty
FROM parsed_rows
WHERE resource = 'ridership' AND origin = 'feed'
