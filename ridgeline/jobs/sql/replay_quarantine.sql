SELECT
    file_name,
    reason AS first_reason,
    if(version = 'v4', structural_reason, reason) AS replay_reason,
    if(replay_reason IS NULL, plane_rows, 0) AS plane_rows
FROM file_verdicts
LEFT JOIN file_sizes USING (file_name)
WHERE reason IS NOT NULL
