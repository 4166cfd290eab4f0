SELECT station_complex, f.historical, provider_available, count(*) AS station_count,
    max(revision_id) AS last_revision_id
FROM revised_stations JOIN flags_by_origin f USING (station_complex)
WHERE origin = 'revised'
GROUP BY ALL
