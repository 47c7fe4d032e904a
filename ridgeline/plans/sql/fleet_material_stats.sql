SELECT
    material,
    count(area) AS area_count,
    avg(area) AS area_mean,
    stddev_samp(area) AS area_std,
    min(area) AS area_min,
    quantile_cont(area, 0.25) AS area_p25,
    quantile_cont(area, 0.5) AS area_p50,
    quantile_cont(area, 0.75) AS area_p75,
    max(area) AS area_max,
    (SELECT avg(w.area) FROM archive_wide_planes AS w WHERE w.material = p.material) AS wide_mean
FROM archive_planes AS p
WHERE material IS NOT NULL
GROUP BY material
