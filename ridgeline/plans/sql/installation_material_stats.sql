SELECT
    installation_id,
    material,
    count(total_roof_area) AS total_count,
    avg(total_roof_area) AS total_mean,
    stddev_samp(total_roof_area) AS total_std,
    min(total_roof_area) AS total_min,
    quantile_cont(total_roof_area, 0.25) AS total_p25,
    quantile_cont(total_roof_area, 0.5) AS total_p50,
    quantile_cont(total_roof_area, 0.75) AS total_p75,
    max(total_roof_area) AS total_max,
    count(area) AS area_count,
    avg(area) AS area_mean,
    stddev_samp(area) AS area_std,
    min(area) AS area_min,
    quantile_cont(area, 0.25) AS area_p25,
    quantile_cont(area, 0.5) AS area_p50,
    quantile_cont(area, 0.75) AS area_p75,
    max(area) AS area_max
FROM archive_planes
WHERE installation_id IS NOT NULL AND material IS NOT NULL
GROUP BY ALL
