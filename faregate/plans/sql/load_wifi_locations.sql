SELECT * EXCLUDE (origin) FROM loaded_stations WHERE origin = 'pages'
