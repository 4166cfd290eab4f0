SELECT CAST(grouping(transit_month, borough, transit_mode, payment_method) AS INTEGER) AS rolled_up,
    transit_month, borough, transit_mode, payment_method, count(*) AS row_count,
    count(DISTINCT station_complex) AS complex_count, sum(ridership) AS ridership, sum(transfers) AS transfers
FROM (SELECT *, CAST(date_trunc('month', transit_timestamp) AS DATE) AS transit_month FROM stored_ridership)
GROUP BY CUBE (transit_month, borough, transit_mode, payment_method)
HAVING count(*) > 0
