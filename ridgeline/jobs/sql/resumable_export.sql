SELECT
    file_name,
    if(reason IS NULL, 'accepted', 'rejected') AS status,
    if(reason IS NULL, plane_rows, 0) AS plane_rows,
    if(reason IS NULL, obstruction_rows, 0) AS obstruction_rows,
    if(reason IS NULL, polygon_rows, 0) AS polygon_rows
FROM file_verdicts
LEFT JOIN file_sizes USING (file_name)
