SELECT installation_id, doc_key AS delivery_id, document_id, created_at, plane_count AS planes
FROM feed_documents
WHERE installation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY installation_id ORDER BY created_at DESC NULLS LAST, doc_key DESC
) = 1
