SELECT id AS document_id, installationid AS installation_id, edge_id, edge_x, edge_y
FROM archive_outline_edges
