WITH RECURSIVE buildings AS (
    SELECT file_name, generate_subscripts(items, 1)::INTEGER AS building_no, unnest(items) AS item
    FROM (SELECT file_name, doc -> '$.siteModel.buildings[*]' AS items FROM file_objects)
),
nodes AS (
    SELECT
        file_name, building_no, generate_subscripts(items, 1)::INTEGER AS plane_no,
        []::VARCHAR [] AS keys, unnest(items) AS node
    FROM (SELECT *, item -> '$.mountingPlanes[*]' AS items FROM buildings)
    UNION ALL
    SELECT
        file_name, building_no, plane_no,
        list_append(keys, unnest(json_keys(node))), unnest(node -> '$.*')
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT
    file_name,
    building_no,
    plane_no,
    array_to_string(keys, '.') AS field_path,
    CASE json_type(node)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS json_type,
    CASE WHEN json_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE json_type
        WHEN 'array' THEN json_array_length(node)::DOUBLE WHEN 'number' THEN node::DOUBLE
    END AS number_value
FROM nodes
WHERE len(keys) > 0 AND json_type(node) NOT IN ('OBJECT', 'NULL')
