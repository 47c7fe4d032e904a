SELECT * REPLACE (
    CASE WHEN pitch < 30 THEN 30 WHEN pitch > 45 THEN 45 ELSE pitch END AS pitch,
    CASE WHEN azimuth < 90 THEN 90 WHEN azimuth > 270 THEN 270 ELSE azimuth END AS azimuth
)
FROM archive_wide_planes
