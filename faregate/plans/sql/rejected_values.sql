SELECT resource || '_feed' AS source_table, row_id, fault[1] AS field_name, fault[2] AS raw_value, fault[3] AS reason
FROM (SELECT resource, row_id, unnest(faults) AS fault FROM checked_rows WHERE origin = 'feed')
