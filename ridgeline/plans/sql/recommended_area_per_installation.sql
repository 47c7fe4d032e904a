WITH newest AS (
    SELECT installation_id, doc_key
    FROM archive_documents
    WHERE installation_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY installation_id ORDER BY created_at DESC NULLS LAST, doc_key DESC
    ) = 1
),
judged AS (
    SELECT
        doc_key,
        plane_no,
        greatest(area, 0) AS counted,
        pitch BETWEEN 30 AND 45 AND azimuth BETWEEN 90 AND 270 AS good
    FROM archive_planes
)
SELECT
    installation_id,
    doc_key,
    count(plane_no) AS planes,
    count(plane_no) FILTER (good) AS recommended_planes,
    coalesce(sum(counted), 0) AS area,
    coalesce(sum(counted) FILTER (good), 0) AS recommended_area,
    recommended_area / nullif(area, 0) AS recommended_share
FROM newest
LEFT JOIN judged USING (doc_key)
GROUP BY installation_id, doc_key
