SELECT * EXCLUDE (origin) FROM loaded_ridership WHERE origin = 'feed'
