SELECT * FROM ridership_feed
WHERE row_id IN (
    SELECT row_id FROM typed_ridership WHERE origin = 'feed' AND transit_timestamp >= TIMESTAMP '2024-01-01'
)
