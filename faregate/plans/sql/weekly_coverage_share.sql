SELECT CAST(date_trunc('week', transit_timestamp) AS DATE) AS week_start, borough,
    coalesce(sum(r.ridership), 0) AS ridership,
    coalesce(sum(r.ridership) FILTER (has_wifi), 0) / nullif(sum(r.ridership), 0) AS wifi_share,
    coalesce(sum(r.ridership) FILTER (provider_available), 0) / nullif(sum(r.ridership), 0) AS provider_share,
    coalesce(sum(r.ridership) FILTER (f.station_complex IS NULL), 0) / nullif(sum(r.ridership), 0) AS unmatched_share
FROM (
    SELECT *, station_complex IN (SELECT station_complex FROM stored_wifi WHERE wifi_available) AS has_wifi
    FROM stored_ridership
) r
LEFT JOIN stored_flags f USING (station_complex)
GROUP BY week_start, borough
