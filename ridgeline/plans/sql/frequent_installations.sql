SELECT
    installation_id,
    count(*) AS estimated_planes,
    (sum(count(*)) OVER ())::BIGINT AS total_planes
FROM archive_planes
WHERE installation_id IS NOT NULL
GROUP BY installation_id
QUALIFY estimated_planes * 100 >= total_planes
