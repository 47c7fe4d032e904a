SELECT
    doc_key, plane_id, p.building_no, p.plane_no, penetration_id, obstruction_id,
    penetration_x AS edge_x, penetration_y AS edge_y
FROM archive_planes AS p
LEFT JOIN archive_penetration_edges USING (doc_key, plane_id)
