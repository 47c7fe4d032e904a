${source}_rows AS (
    SELECT
        *,
        AS_TEXT(id) AS document_id,
        AS_TEXT(installationid) AS installation_id,
        AS_TEXT(datecreated) AS date_created,
        AS_TEXT(externalsitemodelsourceid) AS source_id,
        CASE WHEN regexp_full_match(
            datecreated,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN TRY_CAST(datecreated AS TIMESTAMPTZ) END AS created_at,
        coalesce(version IN ('v1', 'v2', 'v3'), FALSE) AS supported,
        coalesce(list_sum([len(b.mountingplanes) FOR b IN sitemodel.buildings]), 0)::BIGINT
            AS plane_count
    FROM ${source}_input
),
${source}_documents AS (SELECT * FROM ${source}_rows WHERE supported),
${source}_buildings AS (
    SELECT
        *,
        building.isprimarybuilding AS is_primary_building,
        AS_NUMBER(building.totalroofarea) AS total_roof_area
    FROM (
        SELECT
            * EXCLUDE (sitemodel),
            generate_subscripts(sitemodel.buildings, 1)::INTEGER AS building_no,
            unnest(sitemodel.buildings) AS building
        FROM ${source}_documents
    )
),
${source}_planes AS (
    SELECT
        *,
        AS_TEXT(plane.id) AS plane_id,
        AS_TEXT(plane.roofmaterialtype) AS material,
        AS_NUMBER(plane.area) AS area,
        AS_NUMBER(plane.pitchangle) AS pitch,
        AS_NUMBER(plane.azimuthangle) AS azimuth,
        plane.centroid.x AS centroid_x,
        plane.centroid.y AS centroid_y,
        plane.azimuthvector.x AS azimuth_vector_x,
        plane.azimuthvector.y AS azimuth_vector_y
    FROM (
        SELECT
            * EXCLUDE (building),
            generate_subscripts(building.mountingplanes, 1)::INTEGER AS plane_no,
            unnest(building.mountingplanes) AS plane
        FROM ${source}_buildings
    )
),
${source}_holes AS (
    SELECT
        doc_key, building_no, plane_no, plane_id,
        generate_subscripts(plane.polygon.interiorrings, 1)::INTEGER AS ring_no,
        unnest(plane.polygon.interiorrings) AS hole
    FROM ${source}_planes
),
${source}_penetrations AS (
    SELECT
        doc_key, building_no, plane_no, plane_id,
        generate_subscripts(plane.penetrations, 1)::INTEGER AS penetration_no,
        unnest(plane.penetrations) AS penetration
    FROM ${source}_planes
),
${source}_obstructions AS (
    SELECT
        *,
        AS_TEXT(obstruction.id) AS obstruction_id,
        AS_TEXT(obstruction.shapetype) AS shape,
        AS_TEXT(obstruction.featurename) AS feature,
        AS_NUMBER(obstruction.radius) AS radius,
        obstruction.center.x AS center_x,
        obstruction.center.y AS center_y
    FROM (
        SELECT
            * EXCLUDE (sitemodel),
            generate_subscripts(sitemodel.obstructions, 1)::INTEGER AS obstruction_no,
            unnest(sitemodel.obstructions) AS obstruction
        FROM ${source}_documents
    )
),
${source}_ring_edges AS (
    SELECT
        * EXCLUDE (edge), 'exterior' AS ring_kind,
        edge.id AS exterior_id, edge.start.x AS exterior_x, edge.start.y AS exterior_y
    FROM (
        SELECT
            doc_key, building_no, plane_no, plane_id,
            unnest(plane.polygon.exteriorring.edges) AS edge
        FROM ${source}_planes
    )
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (edge), 'interior' AS ring_kind,
        edge.id AS interior_id, edge.start.x AS interior_x, edge.start.y AS interior_y
    FROM (
        SELECT
            doc_key, building_no, plane_no, plane_id,
            hole.windingdirection AS winding_direction, unnest(hole.edges) AS edge
        FROM ${source}_holes
    )
),
${source}_penetration_edges AS (
    SELECT * EXCLUDE (edge), edge.start.x AS penetration_x, edge.start.y AS penetration_y
    FROM (
        SELECT
            doc_key, building_no, plane_no, plane_id,
            penetration.id AS penetration_id, penetration.obstructionid AS obstruction_id,
            unnest(penetration.ring.edges) AS edge
        FROM ${source}_penetrations
    )
),
${source}_obstruction_edges AS (
    SELECT * EXCLUDE (edge), edge.id AS edge_id, edge.start.x AS edge_x, edge.start.y AS edge_y
    FROM (
        SELECT doc_key, obstruction_no, obstruction_id, unnest(obstruction.ring.edges) AS edge
        FROM ${source}_obstructions
    )
),
${source}_outline_edges AS (
    SELECT * EXCLUDE (edge), edge.id AS edge_id, edge.start.x AS edge_x, edge.start.y AS edge_y
    FROM (
        SELECT
            doc_key, building_no, id, installationid,
            unnest(building.polygon.exteriorring.edges) AS edge
        FROM ${source}_buildings
    )
),
${source}_wide_planes AS (
    SELECT
        document_id, installation_id, date_created, version, source_id,
        is_primary_building, total_roof_area, p.plane_id, material, area, pitch, azimuth,
        centroid_x, centroid_y, azimuth_vector_x, azimuth_vector_y,
        plane.coordinatesystem.origin.x AS origin_x, plane.coordinatesystem.origin.y AS origin_y,
        exterior_id, exterior_x, exterior_y, interior_id, interior_x, interior_y,
        winding_direction, penetration_id, obstruction_id, penetration_x, penetration_y
    FROM ${source}_planes AS p
    LEFT JOIN ${source}_ring_edges USING (doc_key, building_no, plane_no)
    LEFT JOIN ${source}_penetration_edges USING (doc_key, building_no, plane_no)
),
${source}_wide_obstructions AS (
    SELECT
        document_id, installation_id, date_created, version, source_id,
        o.obstruction_id, shape, feature, radius, center_x, center_y, edge_id, edge_x, edge_y
    FROM ${source}_obstructions AS o
    LEFT JOIN ${source}_obstruction_edges USING (doc_key, obstruction_no)
),
-- The sides, from corner a to corner b, of every sound ring of a plane or an obstruction.
${source}_sides AS (
    SELECT
        * EXCLUDE (edges),
        unnest([e.start FOR e IN edges]) AS a,
        unnest([e.start FOR e IN edges[2:] || edges[:1]]) AS b
    FROM (
        SELECT
            doc_key, building_no, plane_no, 'outline' AS kind, 0 AS ring_no,
            plane.polygon.exteriorring.edges AS edges
        FROM ${source}_planes
        UNION ALL
        SELECT doc_key, building_no, plane_no, 'hole', ring_no, hole.edges FROM ${source}_holes
        UNION ALL
        SELECT doc_key, building_no, plane_no, 'penetration', penetration_no, penetration.ring.edges
        FROM ${source}_penetrations
        UNION ALL
        SELECT doc_key, NULL, NULL, 'obstruction', obstruction_no, obstruction.ring.edges
        FROM ${source}_obstructions
    )
    WHERE
        len(edges) >= 3
        AND len([1 FOR e IN edges IF isfinite(e.start.x) AND isfinite(e.start.y)]) = len(edges)
)
