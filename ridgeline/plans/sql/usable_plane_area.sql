WITH rings AS (
    SELECT
        doc_key, building_no, plane_no, kind, ring_no,
        abs(sum(a.x * b.y - b.x * a.y)) / 2 AS enclosed,
        sum(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS around
    FROM archive_sides
    GROUP BY ALL
)
SELECT
    doc_key, building_no, plane_no,
    sum(around) FILTER (kind = 'outline') AS perimeter,
    sum(enclosed) FILTER (kind = 'outline') AS outline_area,
    coalesce(sum(enclosed) FILTER (kind = 'hole'), 0) AS hole_area,
    coalesce(sum(enclosed) FILTER (kind = 'penetration'), 0) AS penetration_area,
    CASE WHEN pitch >= 0 AND pitch < 90
        THEN greatest(0, outline_area - hole_area - penetration_area) / cos(radians(pitch))
    END AS usable_area
FROM archive_planes
JOIN rings USING (doc_key, building_no, plane_no)
GROUP BY doc_key, building_no, plane_no, pitch
HAVING outline_area IS NOT NULL
