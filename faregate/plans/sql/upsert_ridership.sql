SELECT * EXCLUDE (revision_id, inserted) FROM revised_ridership
