WITH totals AS (
    SELECT
        count(*) AS files,
        count(reason) AS invalid,
        coalesce(sum(plane_rows) FILTER (reason IS NULL), 0)::BIGINT AS published_rows
    FROM file_verdicts
    LEFT JOIN file_sizes USING (file_name)
)
SELECT
    1 AS run_no, files - invalid AS files, 0::BIGINT AS invalid_files, 'completed' AS status,
    published_rows
FROM totals
UNION ALL
SELECT 2, files, invalid, if(invalid > 0, 'stopped', 'completed'), published_rows FROM totals
