WITH rings AS (
    SELECT *
    FROM (
        SELECT
            concat_ws(' ', 'building', doc_key, building_no) AS parent,
            unnest(list_concat(
                [len(building.polygon.exteriorring.edges)],
                [len(r.edges) FOR r IN building.polygon.interiorrings]
            )) AS edges
        FROM archive_buildings
        UNION ALL
        SELECT
            concat_ws(' ', 'plane', doc_key, building_no, plane_no),
            unnest(list_concat(
                [len(plane.polygon.exteriorring.edges)],
                [len(r.edges) FOR r IN plane.polygon.interiorrings]
            ))
        FROM archive_planes
        UNION ALL
        SELECT
            concat_ws(' ', 'penetration', doc_key, building_no, plane_no, penetration_no),
            len(penetration.ring.edges)
        FROM archive_penetrations
        UNION ALL
        SELECT concat_ws(' ', 'obstruction', doc_key, obstruction_no), len(obstruction.ring.edges)
        FROM archive_obstructions
    )
    WHERE edges > 0
),
counts (table_name, row_count, parent_count) AS (
    SELECT 'installations', count(DISTINCT installation_id), 0 FROM archive_documents
    UNION ALL
    SELECT 'documents', count(*), count(DISTINCT installation_id) FROM archive_documents
    UNION ALL
    SELECT 'buildings', count(*), count(DISTINCT doc_key) FROM archive_buildings
    UNION ALL
    SELECT 'obstructions', count(*), count(DISTINCT doc_key) FROM archive_obstructions
    UNION ALL
    SELECT 'planes', count(*), count(DISTINCT (doc_key, building_no)) FROM archive_planes
    UNION ALL
    SELECT 'penetrations', count(*), count(DISTINCT (doc_key, building_no, plane_no))
    FROM archive_penetrations
    UNION ALL
    SELECT 'rings', count(*), count(DISTINCT parent) FROM rings
    UNION ALL
    SELECT 'edges', coalesce(sum(edges), 0)::BIGINT, count(*) FROM rings
)
SELECT table_name, row_count, row_count AS key_count, parent_count, 0::BIGINT AS orphan_count
FROM counts
