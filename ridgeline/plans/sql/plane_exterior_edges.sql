SELECT doc_key, plane_id, exterior_id AS edge_id, exterior_x AS edge_x, exterior_y AS edge_y
FROM archive_ring_edges
WHERE ring_kind = 'exterior' AND plane_id IS NOT NULL
