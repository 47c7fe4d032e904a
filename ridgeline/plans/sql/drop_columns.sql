SELECT
    doc_key,
    obstruction.id AS obstruction_id,
    obstruction.shapetype AS "obstruction_shapeType",
    obstruction.featurename AS "obstruction_featureName",
    obstruction.radius AS obstruction_radius,
    center_x AS obstruction_center_x,
    center_y AS obstruction_center_y
FROM archive_obstructions
