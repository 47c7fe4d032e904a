SELECT doc_key, building_no, plane_no, penetration_no, penetration.id AS penetration_id
FROM archive_planes
LEFT JOIN archive_penetrations USING (doc_key, building_no, plane_no)
