SELECT doc_key, building_no, edge_id, edge_x AS edge_start_x, edge_y AS edge_start_y
FROM archive_outline_edges
