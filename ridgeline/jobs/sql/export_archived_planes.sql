SELECT
    doc_key, building_no, plane_no, document_id, installation_id, date_created, version, source_id,
    is_primary_building, total_roof_area, plane_id, material, area, pitch, azimuth,
    centroid_x, centroid_y, azimuth_vector_x, azimuth_vector_y,
    plane.coordinatesystem.origin.x AS origin_x, plane.coordinatesystem.origin.y AS origin_y,
    nullif(len(plane.penetrations), 0)::INTEGER AS penetrations
FROM archive_planes
