SELECT * FROM archive_wide_planes
