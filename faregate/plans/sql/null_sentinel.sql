SELECT row_id, coalesce(location, 'null') = 'null' AS location_missing,
    coalesce(georeference, 'null') = 'null' AS georeference_missing
FROM wifi_feed
