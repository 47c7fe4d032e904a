SELECT
    nullif(id, '') AS document_id,
    nullif(installationid, '') AS installation_id,
    nullif(edge_id, '') AS edge_id,
    edge_x,
    edge_y
FROM file_outline_edges
