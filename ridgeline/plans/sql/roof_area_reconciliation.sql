SELECT
    doc_key,
    building_no,
    b.total_roof_area AS stated_area,
    count(plane_no) AS planes,
    count(plane_no) - count(area) AS planes_without_area,
    sum(area ORDER BY plane_no) AS plane_area,
    CASE
        WHEN stated_area IS NULL OR planes = 0 OR planes_without_area > 0 THEN 'unknown'
        WHEN abs(stated_area - plane_area) <= 0.01 * abs(stated_area) THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM archive_buildings AS b
LEFT JOIN archive_planes USING (doc_key, building_no)
GROUP BY doc_key, building_no, stated_area
