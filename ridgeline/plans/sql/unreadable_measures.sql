WITH measures (doc_key, field_name, raw_value) AS (
    SELECT
        doc_key,
        unnest(['area', 'pitch', 'azimuth']),
        unnest([plane.area, plane.pitchangle, plane.azimuthangle])
    FROM archive_planes
    UNION ALL
    SELECT doc_key, 'total_roof_area', building.totalroofarea FROM archive_buildings
    UNION ALL
    SELECT doc_key, 'radius', obstruction.radius FROM archive_obstructions
)
SELECT
    field_name,
    raw_value,
    count(*) AS occurrences,
    count(DISTINCT doc_key) AS documents,
    min(doc_key) AS first_doc_key
FROM measures
WHERE AS_TEXT(raw_value) IS NOT NULL AND AS_NUMBER(raw_value) IS NULL
GROUP BY ALL
