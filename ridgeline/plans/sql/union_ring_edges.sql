SELECT
    doc_key,
    plane_id,
    exterior_id AS exterior_edge_id,
    exterior_x AS exterior_edge_x,
    exterior_y AS exterior_edge_y,
    winding_direction AS interior_winding_direction,
    interior_id AS interior_edge_id,
    interior_x AS interior_edge_x,
    interior_y AS interior_edge_y
FROM archive_ring_edges
WHERE plane_id IS NOT NULL
