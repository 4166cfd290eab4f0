SELECT transit_timestamp, date_trunc('day', transit_timestamp) AS transit_date, count(*) AS row_count
FROM stored_ridership
GROUP BY ALL
