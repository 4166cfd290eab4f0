SELECT *, transfers / nullif(ridership, 0) AS transfer_rate,
    sum(transfers) OVER area / nullif(sum(ridership) OVER area, 0) AS borough_rate
FROM (
    SELECT borough, fare_class_category, isodow(transit_timestamp) >= 6 AS weekend, sum(ridership) AS ridership,
        sum(transfers) AS transfers
    FROM stored_ridership
    WHERE ridership IS NOT NULL AND transfers IS NOT NULL
    GROUP BY ALL
)
WINDOW area AS (PARTITION BY borough, weekend)
