SELECT station_complex, max(served) AS provider_available, count(*) FILTER (served) AS stations
FROM (SELECT station_complex, true IN (att, sprint, t_mobile, verizon) AS served FROM stored_wifi)
GROUP BY station_complex
