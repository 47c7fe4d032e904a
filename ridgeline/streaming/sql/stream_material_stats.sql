SELECT
    material,
    count(*) AS planes,
    count(area) AS area_count,
    avg(area) AS area_mean,
    stddev_samp(area) AS area_std,
    min(area) AS area_min,
    max(area) AS area_max
FROM feed_planes
WHERE material IS NOT NULL
GROUP BY ALL
