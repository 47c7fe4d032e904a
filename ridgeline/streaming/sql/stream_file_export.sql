SELECT
    (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day,
    count(*) - count(reason) AS accepted_files,
    count(reason) AS rejected_files,
    sum(if(reason IS NULL, plane_rows, 0))::BIGINT AS plane_rows,
    sum(if(reason IS NULL, obstruction_rows, 0))::BIGINT AS obstruction_rows,
    sum(if(reason IS NULL, polygon_rows, 0))::BIGINT AS polygon_rows
FROM file_verdicts
LEFT JOIN file_sizes USING (file_name)
GROUP BY ALL
