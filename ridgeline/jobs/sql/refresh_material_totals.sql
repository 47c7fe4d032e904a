WITH ranked AS (
    SELECT
        from_feed,
        doc_key,
        NOT from_feed AND row_number() OVER (
            PARTITION BY document_id, from_feed ORDER BY created_at DESC NULLS LAST, doc_key DESC
        ) = 1 AS won_before,
        row_number() OVER (
            PARTITION BY document_id
            ORDER BY created_at DESC NULLS LAST, from_feed DESC, doc_key DESC
        ) = 1 AS won_after
    FROM (
        SELECT document_id, FALSE AS from_feed, doc_key, created_at FROM archive_documents
        UNION ALL
        SELECT document_id, TRUE, doc_key, created_at FROM feed_documents
    )
    WHERE document_id IS NOT NULL
),
planes AS (
    SELECT FALSE AS from_feed, doc_key, material, area FROM archive_planes
    UNION ALL
    SELECT TRUE, doc_key, material, area FROM feed_planes
)
SELECT
    material,
    count(*) FILTER (won_before) AS planes_before,
    count(*) FILTER (won_after) AS planes_after,
    coalesce(sum(area) FILTER (won_before), 0) AS area_before,
    coalesce(sum(area) FILTER (won_after), 0) AS area_after
FROM planes
JOIN ranked USING (from_feed, doc_key)
WHERE material IS NOT NULL AND (won_before OR won_after)
GROUP BY ALL
