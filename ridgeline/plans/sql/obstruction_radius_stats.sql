SELECT
    shape,
    feature,
    count(*) AS obstructions,
    count(radius) AS radius_count,
    avg(radius) AS radius_mean,
    stddev_samp(radius) AS radius_std,
    min(radius) AS radius_min,
    quantile_cont(radius, 0.25) AS radius_p25,
    quantile_cont(radius, 0.5) AS radius_p50,
    quantile_cont(radius, 0.75) AS radius_p75,
    max(radius) AS radius_max
FROM archive_obstructions
WHERE shape IS NOT NULL AND feature IS NOT NULL
GROUP BY ALL
