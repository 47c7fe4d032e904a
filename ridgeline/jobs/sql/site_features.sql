WITH of_planes AS (
    SELECT
        doc_key,
        sum(len(plane.penetrations)) AS penetrations,
        sum(area) FILTER (area > 0) AS positive_area,
        sum(area) FILTER (area > 0 AND pitch IS NOT NULL) AS weight,
        sum(area * pitch) FILTER (area > 0) AS pitches,
        sum(area * least(greatest(pitch, 30), 45)) FILTER (area > 0 AND pitch IS NOT NULL)
            AS corrected_pitches
    FROM archive_planes
    GROUP BY doc_key
),
main_materials AS (
    SELECT doc_key, material
    FROM archive_planes
    WHERE material IS NOT NULL
    GROUP BY doc_key, material
    QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY count(*) DESC, material) = 1
)
SELECT
    doc_key,
    coalesce(len(sitemodel.buildings), 0) AS buildings,
    plane_count AS planes,
    coalesce(penetrations, 0)::BIGINT AS penetrations,
    coalesce(len(sitemodel.obstructions), 0) AS obstructions,
    coalesce(positive_area, 0) AS area,
    pitches / weight AS mean_pitch,
    corrected_pitches / weight AS mean_corrected_pitch,
    material AS main_material,
    doc_key IN (SELECT doc_key FROM archive_obstructions WHERE radius > 0) AS has_obstruction
FROM archive_documents
LEFT JOIN of_planes USING (doc_key)
LEFT JOIN main_materials USING (doc_key)
