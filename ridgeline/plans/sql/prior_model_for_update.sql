SELECT
    u.doc_key AS delivery_id,
    u.installation_id,
    u.created_at,
    a.doc_key AS prior_doc_key,
    a.created_at AS prior_created_at,
    u.plane_count - a.plane_count AS plane_change
FROM feed_documents AS u
LEFT JOIN archive_documents AS a
    ON u.installation_id = a.installation_id AND u.created_at >= a.created_at
QUALIFY row_number() OVER (PARTITION BY u.doc_key ORDER BY a.created_at DESC, a.doc_key DESC) = 1
