SELECT
    doc_key, p.building_no, p.plane_no, plane_id,
    ring_kind, coalesce(exterior_id, interior_id) AS ring_edge_id,
    penetration_id, obstruction_id, penetration_x, penetration_y
FROM archive_planes AS p
LEFT JOIN archive_ring_edges USING (doc_key, plane_id)
LEFT JOIN archive_penetration_edges USING (doc_key, plane_id)
