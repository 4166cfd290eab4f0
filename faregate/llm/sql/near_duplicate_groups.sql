WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first : first + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS first FROM split WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split
    LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles AS one
    JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM shared
    JOIN sizes AS one ON one.doc_id = a
    JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes
JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
