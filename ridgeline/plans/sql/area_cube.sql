SELECT
    grouping(version, material, is_primary_building)::INTEGER AS rolled_up,
    version,
    material,
    is_primary_building,
    count(*) AS planes,
    count(DISTINCT doc_key) AS documents,
    sum(area) AS area
FROM archive_planes
GROUP BY CUBE (version, material, is_primary_building)
HAVING count(*) > 0
