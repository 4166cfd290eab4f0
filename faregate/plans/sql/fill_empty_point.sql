SELECT row_id, coalesce(nullif(georeference, 'null'), '{"type":"Point","coordinates":[]}') AS georeference
FROM wifi_feed
