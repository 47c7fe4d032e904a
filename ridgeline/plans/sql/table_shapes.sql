SELECT 'mountingPlanes' AS table_name, count(*) AS row_count, 29 AS column_count
FROM archive_wide_planes
UNION ALL
SELECT 'obstructions', count(*), 14 FROM archive_wide_obstructions
UNION ALL
SELECT 'buildingPolygon', count(*), 5 FROM archive_outline_edges
