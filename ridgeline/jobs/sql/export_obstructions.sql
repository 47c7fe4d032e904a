SELECT * REPLACE (nullif(edge_id, '') AS edge_id) FROM file_wide_obstructions
