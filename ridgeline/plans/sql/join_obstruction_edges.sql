SELECT doc_key, o.obstruction_no, obstruction_id, shape, feature, edge_id, edge_x, edge_y
FROM archive_obstructions AS o
LEFT JOIN archive_obstruction_edges USING (doc_key, obstruction_id)
