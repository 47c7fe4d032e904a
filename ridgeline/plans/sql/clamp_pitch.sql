SELECT
    doc_key, building_no, plane_no, pitch,
    CASE WHEN pitch < 30 THEN 30 WHEN pitch > 45 THEN 45 ELSE pitch END AS corrected_pitch
FROM archive_planes
