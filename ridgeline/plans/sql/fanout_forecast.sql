WITH per_plane AS (
    SELECT doc_key, count(*) AS fan_out
    FROM archive_planes
    LEFT JOIN archive_ring_edges USING (doc_key, building_no, plane_no)
    LEFT JOIN archive_penetration_edges USING (doc_key, building_no, plane_no)
    GROUP BY doc_key, building_no, plane_no
),
per_document AS (
    SELECT
        doc_key,
        count(*) AS planes,
        sum(fan_out)::BIGINT AS wide_rows,
        max(fan_out) AS largest_fanout
    FROM per_plane
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY wide_rows DESC, doc_key))::INTEGER AS place,
    *,
    wide_rows / sum(wide_rows) OVER () AS share
FROM per_document
QUALIFY place <= 100
