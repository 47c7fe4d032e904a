SELECT
    doc_key,
    obstruction_no,
    unnest(list_distinct([
        CASE WHEN rectangle AND radius IS DISTINCT FROM 0 THEN 'rectangle_radius' END,
        CASE WHEN rectangle AND (center_x = 0 AND center_y = 0) IS NOT TRUE
            THEN 'rectangle_center' END,
        CASE WHEN radius = 0 AND NOT rectangle THEN 'zero_radius' END,
        CASE WHEN radius = 12 AND (shape = 'Circle' AND feature = 'DWV-Plastic') IS NOT TRUE
            THEN 'largest_radius' END,
        CASE WHEN radius < 0 OR radius > 12 THEN 'radius_range' END
    ])) AS rule_name,
    shape,
    feature,
    radius
FROM (
    SELECT *, (shape = 'Ring' AND feature = 'Rectangle') IS TRUE AS rectangle
    FROM archive_obstructions
)
