SELECT
    doc_key, plane_id, penetration_id, obstruction_id,
    penetration_x AS edge_x, penetration_y AS edge_y
FROM archive_penetration_edges
WHERE plane_id IS NOT NULL
