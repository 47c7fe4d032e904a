WITH versions AS (
    SELECT document_id, FALSE AS from_feed, doc_key, installationid, created_at, plane_count
    FROM archive_documents
    UNION ALL
    SELECT document_id, TRUE, doc_key, installationid, created_at, plane_count FROM feed_documents
)
SELECT
    document_id,
    CASE
        WHEN bool_and(from_feed) OVER (PARTITION BY document_id) THEN 'inserted'
        WHEN from_feed THEN 'updated'
        ELSE 'kept'
    END AS action,
    doc_key AS row_key,
    installationid AS installation_id,
    created_at,
    plane_count AS planes
FROM versions
WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY document_id ORDER BY created_at DESC NULLS LAST, from_feed DESC, doc_key DESC
) = 1
