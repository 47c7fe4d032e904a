WITH pairs AS (
    SELECT u.doc_key AS delivery_id, a.doc_key AS archived_key
    FROM feed_documents AS u
    JOIN archive_documents AS a USING (document_id)
    QUALIFY row_number() OVER (
        PARTITION BY u.doc_key ORDER BY a.created_at DESC NULLS LAST, a.doc_key DESC
    ) = 1
),
was AS (
    SELECT DISTINCT ON (delivery_id, plane_id)
        delivery_id, archived_key, plane_id, plane_no, material, area, pitch, azimuth
    FROM pairs
    JOIN archive_planes ON archived_key = doc_key AND plane_id IS NOT NULL
    ORDER BY building_no, plane_no
),
now AS (
    SELECT DISTINCT ON (delivery_id, plane_id)
        delivery_id, archived_key, plane_id, plane_no, material, area, pitch, azimuth
    FROM pairs
    JOIN feed_planes ON delivery_id = doc_key AND plane_id IS NOT NULL
    ORDER BY building_no, plane_no
)
SELECT
    delivery_id,
    plane_id,
    archived_key AS doc_key,
    CASE
        WHEN was.plane_no IS NULL THEN 'added'
        WHEN now.plane_no IS NULL THEN 'removed'
        WHEN (was.material, was.area, was.pitch, was.azimuth)
            IS DISTINCT FROM (now.material, now.area, now.pitch, now.azimuth) THEN 'changed'
    END AS change_type,
    was.material AS old_material, now.material AS new_material,
    was.area AS old_area, now.area AS new_area,
    was.pitch AS old_pitch, now.pitch AS new_pitch,
    was.azimuth AS old_azimuth, now.azimuth AS new_azimuth
FROM was
FULL JOIN now USING (delivery_id, archived_key, plane_id)
WHERE change_type IS NOT NULL
