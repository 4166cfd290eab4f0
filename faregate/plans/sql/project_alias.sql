SELECT date_trunc('day', transit_timestamp) AS transit_date, station_complex, ridership FROM stored_ridership
