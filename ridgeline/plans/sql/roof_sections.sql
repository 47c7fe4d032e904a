WITH RECURSIVE borders AS (
    SELECT doc_key, building_no, plane_no, least(a, b) AS low, greatest(a, b) AS high
    FROM archive_sides
    WHERE kind = 'outline' AND a != b
),
touching AS (
    SELECT DISTINCT doc_key, building_no, one.plane_no AS reached, other.plane_no AS onward
    FROM borders AS one
    JOIN borders AS other USING (doc_key, building_no, low, high)
),
reach AS (
    SELECT doc_key, building_no, plane_no, plane_no AS reached FROM archive_planes
    UNION
    SELECT doc_key, building_no, plane_no, onward
    FROM reach
    JOIN touching USING (doc_key, building_no, reached)
)
SELECT doc_key, building_no, plane_no, min(reached) AS section_no, count(*) AS section_planes
FROM reach
GROUP BY ALL
