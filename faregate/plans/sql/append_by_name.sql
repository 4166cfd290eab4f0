SELECT source_table, row_id, created_at, revision_id, issued_at,
    * EXCLUDE (source_table, row_id, created_at, revision_id, issued_at)
FROM (
    SELECT 'ridership_feed' AS source_table, * FROM ridership_feed
    UNION ALL BY NAME
    SELECT 'ridership_revisions' AS source_table, * FROM ridership_revisions
)
