WITH counts AS (
    SELECT
        date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month_start,
        material,
        count(*) AS planes
    FROM archive_planes
    WHERE created_at IS NOT NULL AND material IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.planes / sum(this.planes) OVER (PARTITION BY this.month_start) AS share,
    coalesce(earlier.planes, 0) AS previous_planes,
    (sum(this.planes) OVER (PARTITION BY this.material ORDER BY this.month_start))::BIGINT
        AS running_planes
FROM counts AS this
LEFT JOIN counts AS earlier
    ON this.material = earlier.material
    AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
