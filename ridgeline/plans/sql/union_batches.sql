SELECT
    'archive' AS batch, doc_key AS row_key, building_no, plane_no,
    plane_id, material, area, pitch, azimuth,
    plane.coordinatesystem.origin.x AS origin_x, plane.coordinatesystem.origin.y AS origin_y
FROM archive_planes
UNION ALL BY NAME
SELECT
    'feed' AS batch, doc_key AS row_key, building_no, plane_no,
    plane_id, material, area, pitch, azimuth, AS_NUMBER(plane.solaraccess) AS solar_access
FROM feed_planes
JOIN (SELECT delivery_id AS doc_key FROM roof_updates) USING (doc_key)
