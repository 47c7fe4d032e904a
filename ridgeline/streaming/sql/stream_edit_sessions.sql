WITH marked AS (
    SELECT
        installation_id,
        created_at,
        if(created_at - lag(created_at) OVER in_order > INTERVAL 30 MINUTE, 1, 0) AS starts
    FROM feed_rows
    WHERE installation_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY installation_id ORDER BY created_at)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY installation_id ORDER BY created_at) AS session_no
    FROM marked
)
SELECT
    installation_id,
    min(created_at) AS first_saved_at,
    max(created_at) AS last_saved_at,
    count(*) AS saves
FROM numbered
GROUP BY installation_id, session_no
