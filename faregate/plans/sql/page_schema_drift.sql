SELECT resource, field_name, bool_or(d.field_name IS NOT NULL) AS declared, count(fetch_id) AS record_count,
    count(DISTINCT fetch_id) AS pages_with, coalesce(max(pages), 0) - pages_with AS pages_without,
    min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id
FROM record_fields
FULL JOIN declared_fields d USING (resource, field_name)
LEFT JOIN (SELECT resource, count(*) AS pages FROM good_pages WHERE record_count > 0 GROUP BY resource) USING (resource)
GROUP BY resource, field_name
