SELECT
    doc_key,
    unnest(['area', 'pitch', 'azimuth']) AS field_name,
    unnest([plane.area, plane.pitchangle, plane.azimuthangle]) AS raw_value,
    unnest([area, pitch, azimuth]) AS number
FROM archive_planes
UNION ALL
SELECT doc_key, 'total_roof_area', building.totalroofarea, total_roof_area FROM archive_buildings
UNION ALL
SELECT doc_key, 'radius', obstruction.radius, radius FROM archive_obstructions
