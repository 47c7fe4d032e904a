SELECT doc_key, obstruction_id, edge_id, edge_x, edge_y
FROM archive_obstruction_edges
WHERE obstruction_id IS NOT NULL
