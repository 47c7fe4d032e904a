WITH
buildings AS (
    SELECT *, 'sitemodel.buildings[' || building_no || ']' AS path FROM archive_buildings
),
planes AS (
    SELECT *, 'sitemodel.buildings[' || building_no || '].mountingplanes[' || plane_no || ']' AS path
    FROM archive_planes
),
penetrations AS (
    SELECT
        doc_key,
        path || '.penetrations[' || generate_subscripts(plane.penetrations, 1) || ']' AS path,
        unnest(plane.penetrations) AS penetration
    FROM planes
),
obstructions AS (
    SELECT *, 'sitemodel.obstructions[' || obstruction_no || ']' AS path FROM archive_obstructions
),
polygons AS (
    SELECT *, [ring FOR ring IN polygon.interiorrings IF len(ring.edges) > 0] AS kept
    FROM (
        SELECT doc_key, path, building.polygon AS polygon FROM buildings
        UNION ALL SELECT doc_key, path, plane.polygon FROM planes
    )
),
holes AS (
    SELECT
        doc_key,
        path || '.polygon.interiorrings[' || generate_subscripts(kept, 1) || ']' AS path,
        unnest(kept) AS hole
    FROM polygons
),
edges AS (
    SELECT
        doc_key,
        path || '.edges[' || generate_subscripts(edges, 1) || ']' AS path,
        unnest(edges) AS edge
    FROM (
        SELECT doc_key, path, hole.edges AS edges FROM holes
        UNION ALL
        SELECT doc_key, path || '.polygon.exteriorring', polygon.exteriorring.edges FROM polygons
        UNION ALL SELECT doc_key, path || '.ring', penetration.ring.edges FROM penetrations
        UNION ALL SELECT doc_key, path || '.ring', obstruction.ring.edges FROM obstructions
    )
)
SELECT
    doc_key,
    path AS member_path,
    AS_TEXT(edge.id) AS member_id,
    NULL AS label,
    NULL AS measure,
    CASE WHEN isfinite(edge.start.x) THEN edge.start.x END AS x,
    CASE WHEN isfinite(edge.start.y) THEN edge.start.y END AS y
FROM edges
UNION ALL SELECT doc_key, '', document_id, installation_id, NULL, NULL, NULL FROM archive_documents
UNION ALL SELECT doc_key, path, NULL, NULL, total_roof_area, NULL, NULL FROM buildings
UNION ALL SELECT doc_key, path, plane_id, material, area, NULL, NULL FROM planes
UNION ALL SELECT doc_key, path, obstruction_id, feature, radius, NULL, NULL FROM obstructions
UNION ALL SELECT doc_key, path, NULL, AS_TEXT(hole.windingdirection), NULL, NULL, NULL FROM holes
UNION ALL
SELECT doc_key, path, AS_TEXT(penetration.id), AS_TEXT(penetration.obstructionid), NULL, NULL, NULL
FROM penetrations
