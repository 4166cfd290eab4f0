SELECT date_trunc('hour', transit_timestamp) - to_hours(hours_back) AS window_start, borough, count(*) AS row_count,
    sum(ridership) AS ridership, sum(transfers) AS transfers
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM winning_ridership WHERE origin = 'feed')
GROUP BY ALL
