WITH newest AS (
    SELECT doc_key
    FROM archive_documents
    WHERE installation_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY installation_id ORDER BY created_at DESC NULLS LAST, doc_key DESC
    ) = 1
),
candidates AS (
    SELECT *, if(pitch BETWEEN 30 AND 45, 1, 0) + if(azimuth BETWEEN 90 AND 270, 1, 0) AS ranges_met
    FROM archive_planes
    SEMI JOIN newest USING (doc_key)
    WHERE area > 0
)
SELECT
    installation_id,
    (row_number() OVER (
        PARTITION BY installation_id ORDER BY ranges_met DESC, area DESC, building_no, plane_no
    ))::INTEGER AS place,
    doc_key, building_no, plane_no, ranges_met, area
FROM candidates
QUALIFY place <= 3
