SELECT * FROM complex_days JOIN stored_flags USING (station_complex)
