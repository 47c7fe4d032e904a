-- DuckDB's JSON reader is not strict: it takes NaN and trailing commas, and of a repeated key the
-- first. Files like that are tested against Python's reader instead.
file_objects AS (
    SELECT file_name, landed_at, content::JSON AS doc
    FROM roof_files
    WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END
),
file_parsed AS (
    SELECT file_name, landed_at, doc, unnest(json_transform(doc, '{
        "id": "VARCHAR", "installationId": "VARCHAR", "dateCreated": "VARCHAR",
        "version": "VARCHAR", "externalSiteModelSourceId": "VARCHAR",
        "siteModel": {
            "buildings": [{
                "isPrimaryBuilding": "BOOLEAN", "totalRoofArea": "VARCHAR",
                "polygon": {
                    "exteriorRing": {
                        "edges": [{"id": "VARCHAR", "start": {"x": "DOUBLE", "y": "DOUBLE"}}]},
                    "interiorRings": [{
                        "edges": [{"id": "VARCHAR", "start": {"x": "DOUBLE", "y": "DOUBLE"}}]}]},
                "mountingPlanes": [{
                    "id": "VARCHAR", "roofMaterialType": "VARCHAR", "area": "VARCHAR",
                    "pitchAngle": "VARCHAR", "azimuthAngle": "VARCHAR",
                    "centroid": {"x": "DOUBLE", "y": "DOUBLE"},
                    "azimuthVector": {"x": "DOUBLE", "y": "DOUBLE"},
                    "coordinateSystem": {"origin": {"x": "DOUBLE", "y": "DOUBLE"}},
                    "polygon": {
                        "exteriorRing": {
                            "edges": [{"id": "VARCHAR", "start": {"x": "DOUBLE", "y": "DOUBLE"}}]},
                        "interiorRings": [{
                            "windingDirection": "VARCHAR",
                            "edges": [{"id": "VARCHAR", "start": {"x": "DOUBLE", "y": "DOUBLE"}}]
                        }]},
                    "penetrations": [{
                        "id": "VARCHAR", "obstructionId": "VARCHAR",
                        "ring": {
                            "edges": [{"id": "VARCHAR", "start": {"x": "DOUBLE", "y": "DOUBLE"}}]}}]
                }]
            }],
            "obstructions": [{
                "id": "VARCHAR", "shapeType": "VARCHAR", "featureName": "VARCHAR",
                "radius": "VARCHAR", "center": {"x": "DOUBLE", "y": "DOUBLE"},
                "ring": {"edges": [{"id": "VARCHAR", "start": {"x": "DOUBLE", "y": "DOUBLE"}}]}
            }]
        }
    }'))
    FROM file_objects
),
file_verdicts AS (
    SELECT
        f.file_name,
        f.landed_at,
        p.version,
        CASE
            WHEN coalesce(list_sum([len(b.mountingplanes) FOR b IN sitemodel.buildings]), 0) = 0
                THEN 'no_mounting_planes'
            WHEN list_bool_or([
                json_type(b, '$.polygon') IS DISTINCT FROM 'OBJECT'
                FOR b IN json_extract(doc, '$.siteModel.buildings[*]')
            ]) THEN 'missing_building_polygon'
        END AS structural_reason,
        CASE
            WHEN p.file_name IS NULL THEN 'malformed_json'
            WHEN NOT coalesce(version IN ('v1', 'v2', 'v3'), FALSE) THEN 'unsupported_version'
            ELSE structural_reason
        END AS reason
    FROM roof_files AS f
    LEFT JOIN file_parsed AS p ON f.file_name = p.file_name
),
-- How many rows each file would have in the three wide tables.
file_sizes AS (
    SELECT
        file_name,
        coalesce(list_sum([
            greatest(
                1,
                coalesce(len(p.polygon.exteriorring.edges), 0)
                + coalesce(list_sum([len(r.edges) FOR r IN p.polygon.interiorrings]), 0)
            ) * greatest(1, list_sum([len(n.ring.edges) FOR n IN p.penetrations]))
            FOR p IN flatten([b.mountingplanes FOR b IN sitemodel.buildings])
        ]), 0)::BIGINT AS plane_rows,
        coalesce(list_sum([
            greatest(1, len(o.ring.edges)) FOR o IN sitemodel.obstructions
        ]), 0)::BIGINT AS obstruction_rows,
        coalesce(list_sum([
            len(b.polygon.exteriorring.edges) FOR b IN sitemodel.buildings
        ]), 0)::BIGINT AS polygon_rows
    FROM file_parsed
),
-- The accepted files, with the file name as doc_key.
file_input AS (
    SELECT file_name AS doc_key, landed_at AS received_at, * EXCLUDE (file_name, landed_at, doc)
    FROM file_parsed
    WHERE file_name IN (SELECT file_name FROM file_verdicts WHERE reason IS NULL)
)
