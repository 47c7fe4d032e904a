SELECT
    version,
    supported,
    count(*) AS documents,
    count(DISTINCT installation_id) AS installations,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM archive_rows
GROUP BY ALL
