-- Every pair of documents with a shingle in common is compared.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM places
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR lead(word, 2) OVER along IS NOT NULL
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles, list(shingle ORDER BY shingle) AS spelled
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles AS x JOIN shingles AS y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS x ON x.doc_id = a
    JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    CASE WHEN n_shingles = 0 THEN doc_id ELSE min(doc_id) OVER (PARTITION BY spelled) END AS copy_of
FROM sizes
