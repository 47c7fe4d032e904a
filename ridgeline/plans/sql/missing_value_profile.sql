WITH buildings AS (SELECT version, unnest(sitemodel.buildings) AS b FROM roof_models),
fields (version, field_name, raw) AS (
    SELECT version, 'total_roof_area', b.totalroofarea FROM buildings
    UNION ALL
    SELECT
        version,
        unnest(['plane_id', 'material', 'area', 'pitch', 'azimuth']),
        unnest([p.id, p.roofmaterialtype, p.area, p.pitchangle, p.azimuthangle])
    FROM (SELECT version, unnest(b.mountingplanes) AS p FROM buildings)
    UNION ALL
    SELECT
        version,
        unnest(['obstruction_id', 'shape', 'feature', 'radius']),
        unnest([o.id, o.shapetype, o.featurename, o.radius])
    FROM (SELECT version, unnest(sitemodel.obstructions) AS o FROM roof_models)
),
classified AS (
    SELECT
        *,
        CASE
            WHEN raw IS NULL THEN 'null'
            WHEN AS_TEXT(raw) IS NULL THEN 'marker'
            WHEN
                field_name IN ('area', 'pitch', 'azimuth', 'total_roof_area', 'radius')
                AND AS_NUMBER(raw) IS NULL THEN 'unreadable'
            ELSE 'usable'
        END AS class
    FROM fields
)
SELECT
    version,
    field_name,
    count(*) AS members,
    count(*) FILTER (class = 'null') AS null_values,
    count(*) FILTER (class = 'marker') AS marker_values,
    count(*) FILTER (class = 'unreadable') AS unreadable_values,
    count(*) FILTER (class = 'usable') AS usable_values
FROM classified
GROUP BY ALL
