WITH rings AS (
    SELECT
        doc_key, building_no, id, installationid,
        generate_subscripts(building.polygon.interiorrings, 1)::INTEGER AS ring_no,
        unnest(building.polygon.interiorrings) AS ring
    FROM archive_buildings
),
edges AS (
    SELECT *, generate_subscripts(ring.edges, 1)::INTEGER AS edge_no, unnest(ring.edges) AS edge
    FROM rings
)
SELECT
    doc_key, building_no, ring_no, edge_no, id AS document_id, installationid AS installation_id,
    ring.windingdirection AS winding_direction,
    edge.id AS edge_id, edge.start.x AS edge_x, edge.start.y AS edge_y
FROM edges
