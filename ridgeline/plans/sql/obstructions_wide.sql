SELECT * FROM archive_wide_obstructions
