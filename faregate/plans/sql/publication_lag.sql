SELECT transit_date, n AS row_count, count(*) FILTER (lag > 24) AS late_rows,
    coalesce(sum(ridership) FILTER (lag > 24), 0) AS late_ridership,
    max(lag) FILTER (place = (n + 1) // 2) AS median_lag,
    max(lag) FILTER (place = (99 * n + 99) // 100) AS p99_lag,
    max(lag) AS max_lag
FROM (
    SELECT *, row_number() OVER (PARTITION BY transit_date ORDER BY lag) AS place,
        count(*) OVER (PARTITION BY transit_date) AS n
    FROM (
        SELECT CAST(transit_timestamp AS DATE) AS transit_date, ridership,
            (epoch_us(created_at) - epoch_us(transit_timestamp)) / 3600e6 AS lag
        FROM winning_ridership
        WHERE origin = 'feed'
    )
)
GROUP BY transit_date, n
