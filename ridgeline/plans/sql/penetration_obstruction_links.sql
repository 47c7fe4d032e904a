WITH named AS (
    SELECT
        doc_key, building_no, plane_no, penetration_no,
        AS_TEXT(penetration.obstructionid) AS obstruction_id
    FROM archive_penetrations
)
SELECT
    doc_key, building_no, plane_no, penetration_no, obstruction_id,
    count(obstruction_no) AS matches,
    CASE
        WHEN obstruction_id IS NULL THEN 'no_reference'
        WHEN matches = 0 THEN 'orphan'
        WHEN matches = 1 THEN 'linked'
        ELSE 'ambiguous'
    END AS status,
    CASE WHEN matches = 1 THEN max(feature) END AS feature,
    CASE WHEN matches = 1 THEN max(radius) END AS radius
FROM named
LEFT JOIN archive_obstructions USING (doc_key, obstruction_id)
GROUP BY doc_key, building_no, plane_no, penetration_no, obstruction_id
