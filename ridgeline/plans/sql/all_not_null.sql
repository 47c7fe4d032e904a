SELECT
    doc_key,
    count(plane_id) = count(*) AS all_plane_id,
    count(material) = count(*) AS all_material,
    count(area) = count(*) AS all_area,
    count(pitch) = count(*) AS all_pitch,
    count(azimuth) = count(*) AS all_azimuth
FROM archive_planes
GROUP BY doc_key
