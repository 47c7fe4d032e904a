SELECT
    doc_key,
    unnest([p.id FOR p IN building.mountingplanes]) AS plane_id,
    id,
    installationid AS "installationId",
    building.isprimarybuilding AS "siteModel_buildings_isPrimaryBuilding",
    building.totalroofarea AS "siteModel_buildings_totalRoofArea"
FROM archive_buildings
