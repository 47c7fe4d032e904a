WITH RECURSIVE tags AS (
    SELECT doc_key, unnest(['installation ' || installation_id, 'source ' || source_id]) AS tag
    FROM archive_rows
),
stars AS (
    SELECT doc_key, min(doc_key) OVER (PARTITION BY tag) AS hub FROM tags WHERE tag IS NOT NULL
),
links (doc_key, onward) AS (SELECT doc_key, hub FROM stars UNION SELECT hub, doc_key FROM stars),
-- Spread from every document that has no lesser one beside it.
reach AS (
    SELECT doc_key AS origin, doc_key
    FROM archive_rows
    WHERE doc_key NOT IN (SELECT doc_key FROM stars WHERE hub < doc_key)
    UNION
    SELECT origin, onward FROM reach JOIN links USING (doc_key) WHERE onward > origin
),
grouped AS (SELECT doc_key, min(origin) AS group_key FROM reach GROUP BY ALL)
SELECT
    doc_key,
    group_key,
    count(*) OVER (PARTITION BY group_key) AS documents,
    count(DISTINCT installation_id) OVER (PARTITION BY group_key) AS installations
FROM grouped
JOIN archive_rows USING (doc_key)
