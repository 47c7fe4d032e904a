SELECT
    doc_key,
    obstruction_no,
    radius,
    radius > 0 AS has_obstruction,
    coalesce(bool_or(radius > 0) OVER (PARTITION BY doc_key), FALSE) AS site_has_obstruction
FROM archive_obstructions
