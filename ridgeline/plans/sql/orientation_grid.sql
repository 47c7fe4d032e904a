SELECT
    CASE
        WHEN turned < 22.5 OR turned >= 337.5 THEN 'N'
        WHEN turned < 67.5 THEN 'NE'
        WHEN turned < 112.5 THEN 'E'
        WHEN turned < 157.5 THEN 'SE'
        WHEN turned < 202.5 THEN 'S'
        WHEN turned < 247.5 THEN 'SW'
        WHEN turned < 292.5 THEN 'W'
        WHEN turned < 337.5 THEN 'NW'
    END AS sector,
    CASE WHEN pitch BETWEEN 0 AND 90 THEN (floor(pitch / 5) * 5)::INTEGER END AS pitch_band,
    count(*) AS planes,
    sum(area) AS area,
    count(*) / sum(count(*)) OVER () AS share
FROM (SELECT pitch, area, azimuth % 360 + if(azimuth < 0, 360, 0) AS turned FROM archive_planes)
GROUP BY sector, pitch_band
