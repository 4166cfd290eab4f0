SELECT pull_id, resource, max(outcome) AS outcome, max(page_offset) AS next_offset, count(*) - 1 AS page_count,
    CAST(coalesce(sum(record_count) FILTER (outcome IS NULL), 0) AS BIGINT) AS record_count
FROM pull_steps
GROUP BY pull_id, resource
