SELECT
    doc_key,
    count(building_no) AS buildings,
    count(building_no) FILTER (is_primary_building) AS primary_buildings,
    count(building_no) FILTER (is_primary_building IS NULL) AS unflagged_buildings,
    CASE
        WHEN buildings = 0 THEN 'no_buildings'
        WHEN primary_buildings = 0 THEN 'no_primary'
        ELSE 'several_primary'
    END AS problem
FROM archive_documents
LEFT JOIN archive_buildings USING (doc_key)
GROUP BY doc_key
HAVING primary_buildings != 1
