SELECT
    doc_key, obstruction_no, document_id, installation_id, date_created, version, source_id,
    obstruction_id, shape, feature, radius, center_x, center_y,
    nullif(len(obstruction.ring.edges), 0)::INTEGER AS ring_edges
FROM archive_obstructions
