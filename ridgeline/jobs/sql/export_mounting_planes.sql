SELECT * REPLACE (
    nullif(exterior_id, '') AS exterior_id,
    nullif(interior_id, '') AS interior_id,
    nullif(winding_direction, '') AS winding_direction,
    nullif(penetration_id, '') AS penetration_id,
    nullif(obstruction_id, '') AS obstruction_id
)
FROM file_wide_planes
