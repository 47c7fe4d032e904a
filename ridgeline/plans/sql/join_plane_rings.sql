SELECT
    doc_key, p.building_no, p.plane_no, plane_id,
    exterior_id, exterior_x, exterior_y, interior_id, interior_x, interior_y, winding_direction
FROM archive_planes AS p
LEFT JOIN archive_ring_edges USING (doc_key, plane_id)
