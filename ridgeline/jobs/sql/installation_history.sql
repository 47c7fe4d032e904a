WITH revisions AS (
    SELECT installation_id, doc_key, created_at, plane_count
    FROM archive_documents
    WHERE installation_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY doc_key = max(doc_key) OVER (PARTITION BY installation_id, created_at)
)
SELECT
    installation_id,
    (row_number() OVER in_order)::INTEGER AS revision_no,
    doc_key,
    created_at AS valid_from,
    lead(created_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current,
    plane_count AS planes,
    plane_count - lag(plane_count) OVER in_order AS plane_change
FROM revisions
WINDOW in_order AS (PARTITION BY installation_id ORDER BY created_at)
