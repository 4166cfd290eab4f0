SELECT * FROM complex_days
