WITH middles AS (
    SELECT doc_key, ring_no AS obstruction_no, avg(a.x) AS x, avg(a.y) AS y
    FROM archive_sides
    WHERE kind = 'obstruction'
    GROUP BY ALL
),
spots AS (
    SELECT
        doc_key,
        obstruction_no,
        isfinite(center_x) AND isfinite(center_y) AND (center_x != 0 OR center_y != 0) AS centered,
        coalesce(x, CASE WHEN centered THEN center_x END) AS spot_x,
        coalesce(y, CASE WHEN centered THEN center_y END) AS spot_y
    FROM archive_obstructions
    LEFT JOIN middles USING (doc_key, obstruction_no)
),
-- Each outline side as seen from each spot: it starts at (x, y) and runs by (dx, dy).
seen AS (
    SELECT
        doc_key, obstruction_no, building_no, plane_no,
        a.x - spot_x AS x, a.y - spot_y AS y, b.x - a.x AS dx, b.y - a.y AS dy,
        (a.y > spot_y) != (b.y > spot_y) AND x - y * dx / dy > 0 AS crossed,
        least(1, greatest(0, -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS along,
        sqrt((x + along * dx) ** 2 + (y + along * dy) ** 2) AS distance
    FROM spots
    JOIN archive_sides USING (doc_key)
    WHERE kind = 'outline' AND spot_x IS NOT NULL
),
covering AS (
    SELECT doc_key, obstruction_no, [building_no, plane_no] AS plane
    FROM seen
    GROUP BY ALL
    HAVING count(*) FILTER (crossed) % 2 = 1 OR min(distance) <= 1e-9
)
SELECT
    doc_key, obstruction_no, spot_x, spot_y,
    count(plane) AS covering_planes, min(plane)[1] AS building_no, min(plane)[2] AS plane_no
FROM spots
LEFT JOIN covering USING (doc_key, obstruction_no)
GROUP BY ALL
