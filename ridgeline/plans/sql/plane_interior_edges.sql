SELECT
    doc_key, plane_id, winding_direction,
    interior_id AS edge_id, interior_x AS edge_x, interior_y AS edge_y
FROM archive_ring_edges
WHERE ring_kind = 'interior' AND plane_id IS NOT NULL
