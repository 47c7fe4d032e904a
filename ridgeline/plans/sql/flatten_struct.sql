SELECT
    doc_key,
    obstruction_no,
    obstruction.id AS obstruction_id,
    center_x AS obstruction_center_x,
    center_y AS obstruction_center_y
FROM archive_obstructions
