WITH newest AS (
    SELECT installation_id, doc_key
    FROM archive_documents
    QUALIFY row_number() OVER (
        PARTITION BY installation_id ORDER BY created_at DESC NULLS LAST, doc_key DESC
    ) = 1
),
old_areas AS (SELECT doc_key, sum(area) AS total FROM archive_planes WHERE area > 0 GROUP BY ALL),
new_areas AS (SELECT doc_key, sum(area) AS total FROM feed_planes WHERE area > 0 GROUP BY ALL)
SELECT
    u.doc_key AS delivery_id,
    newest.doc_key,
    CASE WHEN newest.doc_key IS NOT NULL THEN coalesce(old_areas.total, 0) END AS old_area,
    coalesce(new_areas.total, 0) AS new_area,
    CASE
        WHEN newest.doc_key IS NULL THEN 'no_baseline'
        WHEN abs(new_area - old_area) > 0.1 * old_area THEN 'changed'
        ELSE 'steady'
    END AS status
FROM feed_documents AS u
LEFT JOIN new_areas ON u.doc_key = new_areas.doc_key
LEFT JOIN newest ON u.installation_id = newest.installation_id
LEFT JOIN old_areas ON newest.doc_key = old_areas.doc_key
