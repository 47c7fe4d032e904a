SELECT
    material,
    angle,
    count(*) FILTER (degrees IS NULL) AS missing,
    count(*) FILTER (degrees < low) AS raised,
    count(*) FILTER (degrees > high) AS lowered,
    count(*) FILTER (degrees BETWEEN low AND high) AS unchanged,
    avg(greatest(low - degrees, degrees - high)) FILTER (degrees NOT BETWEEN low AND high)
        AS mean_shift,
    max(greatest(low - degrees, degrees - high)) FILTER (degrees NOT BETWEEN low AND high)
        AS max_shift
FROM (
    SELECT
        material,
        unnest(['pitch', 'azimuth']) AS angle,
        unnest([pitch, azimuth]) AS degrees,
        unnest([30, 90]) AS low,
        unnest([45, 270]) AS high
    FROM archive_planes
)
GROUP BY ALL
