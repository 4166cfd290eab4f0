SELECT fetch_id, position, field_name, field_value
FROM page_records
JOIN (SELECT DISTINCT resource, fetch_id, field_name FROM record_fields) USING (resource, fetch_id)
LEFT JOIN record_fields USING (resource, fetch_id, position, field_name)
WHERE resource = 'wifi'
