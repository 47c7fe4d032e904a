SELECT
    doc_key,
    plane_id AS "siteModel_buildings_mountingPlanes_id",
    penetration_id AS "siteModel_buildings_mountingPlanes_penetrations_ring_edges_id",
    obstruction_id AS "siteModel_buildings_mountingPlanes_penetrations_ring_edges_obstructionId",
    penetration_x AS edge_x,
    penetration_y AS edge_y
FROM archive_penetration_edges
WHERE plane_id IS NOT NULL
