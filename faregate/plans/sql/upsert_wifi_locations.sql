SELECT * EXCLUDE (revision_id) FROM revised_stations
