SELECT
    doc_key,
    plane_id,
    exterior_id AS exterior_edge_id,
    exterior_x AS exterior_edge_x,
    exterior_y AS exterior_edge_y
FROM archive_ring_edges
WHERE ring_kind = 'exterior' AND plane_id IS NOT NULL
