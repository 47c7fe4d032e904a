WITH RECURSIVE nodes AS (
    SELECT
        file_name,
        landed_at,
        CASE WHEN json_type(doc, '$.version') = 'VARCHAR' THEN doc ->> '$.version' END AS version,
        '' AS steps,
        doc AS node
    FROM file_objects
    UNION ALL
    SELECT
        file_name,
        landed_at,
        version,
        steps || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(json_type(node) = 'OBJECT', node -> '$.*', node -> '$[*]'))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT
    version,
    steps[2:] AS path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node))
    END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT file_name) AS files,
    min(landed_at) AS first_landed_at
FROM nodes
WHERE steps != ''
GROUP BY ALL
