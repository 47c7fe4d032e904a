SELECT
    doc_key,
    building_no,
    is_primary_building,
    total_roof_area,
    coalesce(len(building.mountingplanes), 0)::INTEGER AS planes,
    coalesce(len(building.polygon.exteriorring.edges), 0)::INTEGER AS exterior_edges,
    coalesce(len(building.polygon.interiorrings), 0)::INTEGER AS interior_rings
FROM archive_buildings
UNION ALL BY NAME
SELECT doc_key, 0 AS building_no FROM archive_documents ANTI JOIN archive_buildings USING (doc_key)
