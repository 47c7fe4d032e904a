WITH areas AS (
    SELECT doc_key, building_no, plane_no, ring_no, sum(a.x * b.y - b.x * a.y) / 2 AS signed_area
    FROM archive_sides
    WHERE kind = 'hole'
    GROUP BY ALL
)
SELECT
    doc_key, building_no, plane_no, ring_no,
    AS_TEXT(hole.windingdirection) AS stated,
    CASE
        WHEN signed_area > 1e-6 THEN 'CounterClockwise' WHEN signed_area < -1e-6 THEN 'Clockwise'
    END AS measured,
    stated = measured AS agrees
FROM archive_holes
LEFT JOIN areas USING (doc_key, building_no, plane_no, ring_no)
