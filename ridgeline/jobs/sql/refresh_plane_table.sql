WITH winners AS (
    SELECT *
    FROM (
        SELECT document_id, FALSE AS from_feed, doc_key, created_at FROM archive_documents
        UNION ALL
        SELECT document_id, TRUE, doc_key, created_at FROM feed_documents
    )
    WHERE document_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY document_id ORDER BY created_at DESC NULLS LAST, from_feed DESC, doc_key DESC
    ) = 1
),
planes AS (
    SELECT FALSE AS from_feed, * EXCLUDE (plane) FROM archive_planes
    UNION ALL BY NAME
    SELECT TRUE AS from_feed, * EXCLUDE (plane) FROM feed_planes
)
SELECT
    document_id, building_no, plane_no, doc_key AS row_key, plane_id, material, area, pitch, azimuth
FROM planes
SEMI JOIN winners USING (from_feed, doc_key)
