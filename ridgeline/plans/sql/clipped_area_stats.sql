WITH RECURSIVE clipping AS (
    SELECT material, 0 AS rounds, count(*) AS planes, list(area) AS areas
    FROM archive_planes
    WHERE material IS NOT NULL AND area IS NOT NULL
    GROUP BY material
    UNION ALL
    SELECT material, rounds + 1, planes, [x FOR x IN areas IF abs(x - mean) <= reach] AS remaining
    FROM (SELECT *, list_avg(areas) AS mean, 3 * list_stddev_samp(areas) AS reach FROM clipping)
    WHERE list_min(areas) < list_max(areas) AND len(remaining) < len(areas)
)
SELECT
    material,
    rounds,
    len(areas) AS kept,
    planes - len(areas) AS removed,
    list_avg(areas) AS area_mean,
    list_stddev_samp(areas) AS area_std,
    list_min(areas) AS area_min,
    list_max(areas) AS area_max
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY material)
