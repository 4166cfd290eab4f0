SELECT * EXCLUDE (origin, is_valid, revision_id, issued_at, fetch_id, position)
FROM typed_stations
WHERE origin = 'feed' AND is_valid
