SELECT
    doc_key,
    plane.id AS plane_id,
    plane.area AS plane_area,
    plane.pitchangle AS "plane_pitchAngle",
    plane.azimuthangle AS "plane_azimuthAngle",
    plane.roofmaterialtype AS "plane_roofMaterialType"
FROM archive_planes
