SELECT * EXCLUDE (origin) FROM daily_of_loads WHERE origin = 'feed'
