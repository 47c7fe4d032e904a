SELECT
    doc_key, building_no, plane_no, azimuth,
    CASE WHEN azimuth < 90 THEN 90 WHEN azimuth > 270 THEN 270 ELSE azimuth END AS corrected_azimuth
FROM archive_planes
