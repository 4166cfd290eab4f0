SELECT station_complex, max(historical) AS historical, count(*) FILTER (historical) AS stations
FROM stored_wifi
GROUP BY station_complex
