SELECT CAST(transit_timestamp AS DATE) AS transit_date,
    count(*) FILTER (kind = 'added') AS added, count(*) FILTER (kind = 'removed') AS removed,
    count(*) FILTER (kind = 'changed') AS changed, count(*) FILTER (kind = 'unchanged') AS unchanged,
    sum(difference) AS ridership_change
FROM (
    SELECT transit_timestamp, coalesce(n.ridership, 0) - coalesce(s.ridership, 0) AS difference, CASE
        WHEN s.station_complex IS NULL THEN 'added'
        WHEN n.station_complex IS NULL THEN 'removed'
        WHEN n.ridership IS DISTINCT FROM s.ridership OR n.transfers IS DISTINCT FROM s.transfers THEN 'changed'
        ELSE 'unchanged'
    END AS kind
    FROM (SELECT * FROM winning_ridership WHERE origin = 'feed') n
    FULL JOIN stored_ridership s USING (transit_timestamp, station_complex, payment_method, fare_class_category)
)
GROUP BY ALL
