SELECT station_complex, station_name, lines, att, sprint, t_mobile, verizon,
    true IN (att, sprint, t_mobile, verizon) AS provider_available
FROM stored_wifi
