SELECT
    doc_key,
    plane_id,
    penetration.id AS penetration_id,
    penetration.obstructionid AS "penetration_obstructionId"
FROM archive_penetrations
WHERE plane_id IS NOT NULL
