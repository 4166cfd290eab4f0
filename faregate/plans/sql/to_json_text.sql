SELECT fetch_id, position, location, georeference FROM raw_records WHERE resource = 'wifi'
