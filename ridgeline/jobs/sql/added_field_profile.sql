-- Every value of every file is walked, since DuckDB would take the first of a repeated key. `place`
-- has list positions and `pointer` has none. DuckDB respells a number such as 2.50, so files
-- with those are tested without it.
WITH RECURSIVE lists(pointer, table_name, keys) AS (
    VALUES
        ('/siteModel/buildings', NULL, NULL),
        ('/siteModel/buildings/polygon/exteriorRing/edges', 'buildingPolygon', 'edge'),
        ('/siteModel/buildings/mountingPlanes', 'mountingPlanes', 'plane'),
        ('/siteModel/buildings/mountingPlanes/polygon/exteriorRing/edges', 'mountingPlanes', 'edge'),
        ('/siteModel/buildings/mountingPlanes/polygon/interiorRings', NULL, NULL),
        ('/siteModel/buildings/mountingPlanes/polygon/interiorRings/edges', 'mountingPlanes', 'edge'),
        ('/siteModel/buildings/mountingPlanes/penetrations', NULL, NULL),
        ('/siteModel/buildings/mountingPlanes/penetrations/ring/edges', 'mountingPlanes', 'edge'),
        ('/siteModel/obstructions', 'obstructions', 'obstruction'),
        ('/siteModel/obstructions/ring/edges', 'obstructions', 'edge')
),
-- A record's listed values, with all that lies inside them, and its listed objects themselves.
listed(keys, pattern) AS (
    VALUES
        ('edge', '/((id|start/[xy])(/.*)?|start)'),
        ('obstruction',
            '/((id|shapeType|featureName|radius|center/[xy]|ring/edges)(/.*)?|center|ring)'),
        ('plane',
            '/((id|area|pitchAngle|azimuthAngle|roofMaterialType|penetrations'
            || '|(azimuthVector|centroid|coordinateSystem/origin)/[xy]'
            || '|polygon/(exteriorRing/edges|interiorRings))(/.*)?'
            || '|azimuthVector|centroid|coordinateSystem(/origin)?|polygon(/exteriorRing)?)')
),
nodes(file_name, place, pointer, record_place, record_pointer, node) AS (
    SELECT file_name, '', '', '', '', content::JSON
    FROM partner_files
    WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END
    UNION ALL
    SELECT
        file_name,
        place || coalesce(step, '~#' || number),
        pointer || coalesce(step, ''),
        if(step IS NULL, place || '~#' || number, record_place),
        if(step IS NULL, pointer, record_pointer),
        child
    FROM (
        SELECT
            * EXCLUDE (node, children),
            '/' || replace(replace(unnest(json_keys(node)), '~', '~0'), '/', '~1') AS step,
            generate_subscripts(children, 1) AS number,
            unnest(children) AS child
        FROM (
            SELECT *, if(json_type(node) = 'OBJECT', node -> '$.*', node -> '$[*]') AS children
            FROM nodes
            WHERE json_type(node) = if(
                place <> record_place AND pointer IN (SELECT pointer FROM lists), 'ARRAY', 'OBJECT'
            )
        )
    )
    QUALIFY step IS NULL OR number = max(number) OVER (PARTITION BY file_name, place, step)
),
accepted AS (
    SELECT file_name
    FROM nodes
    GROUP BY file_name
    HAVING bool_or(pointer = '/version' AND node::VARCHAR IN ('"v1"', '"v2"', '"v3"'))
        AND bool_or(record_pointer = '/siteModel/buildings/mountingPlanes')
        AND count_if(pointer = '/siteModel/buildings' AND place = record_place)
            = count_if(pointer = '/siteModel/buildings/polygon' AND json_type(node) = 'OBJECT')
),
owned AS (
    SELECT *, regexp_extract(place, '^.*(mountingPlanes|obstructions)~#[0-9]+') AS owner
    FROM nodes
    SEMI JOIN accepted USING (file_name)
),
edges AS (
    SELECT
        file_name,
        owner,
        count_if(pointer NOT LIKE '%/penetrations/%') AS around,
        count_if(pointer LIKE '%/penetrations/%') AS through
    FROM owned
    WHERE place = record_place AND pointer LIKE '%/edges'
    GROUP BY ALL
),
cells AS (
    SELECT
        table_name,
        owned.pointer AS field_path,
        node ->> '$' AS text,
        CASE
            WHEN keys <> 'edge' THEN greatest(around, 1) * greatest(through, 1)
            WHEN record_pointer LIKE '%/penetrations/%' THEN greatest(around, 1)
            ELSE greatest(through, 1)
        END AS fan_out
    FROM owned
    JOIN lists ON record_pointer = lists.pointer
    JOIN listed USING (keys)
    LEFT JOIN edges USING (file_name, owner)
    WHERE place <> record_place
        AND NOT regexp_full_match(owned.pointer[length(record_pointer) + 1:], pattern, 's')
        AND json_type(node) <> 'OBJECT'
        AND text <> ''
        AND (keys = 'edge' OR text NOT IN ('None', 'none'))
)
SELECT
    table_name,
    field_path,
    sum(fan_out)::BIGINT AS filled_rows,
    sum(fan_out * length(text))::BIGINT AS characters,
    sum(if(AS_NUMBER(text) IS NULL, 0, fan_out))::BIGINT AS numeric_rows,
    min(AS_NUMBER(text)) AS min_number,
    max(AS_NUMBER(text)) AS max_number
FROM cells
GROUP BY ALL
