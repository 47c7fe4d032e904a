SELECT
    doc_key, building_no, plane_no, material, area,
    quantile_cont(area, 0.25) OVER (PARTITION BY material) AS p25,
    quantile_cont(area, 0.75) OVER (PARTITION BY material) AS p75,
    CASE
        WHEN area < p25 - 1.5 * (p75 - p25) THEN 'low'
        WHEN area > p75 + 1.5 * (p75 - p25) THEN 'high'
    END AS side
FROM archive_planes
WHERE material IS NOT NULL AND area IS NOT NULL
QUALIFY side IS NOT NULL
