WITH listed AS (
    SELECT
        *,
        flatten([b.mountingplanes FOR b IN sitemodel.buildings]) AS plane_list,
        flatten([p.penetrations FOR p IN plane_list]) AS penetration_list
    FROM file_parsed
)
SELECT
    file_name,
    id AS document_id,
    installationid AS installation_id,
    datecreated AS date_created,
    version,
    externalsitemodelsourceid AS source_id,
    coalesce(len(sitemodel.buildings), 0) AS buildings,
    coalesce(len(plane_list), 0) AS planes,
    coalesce(len(penetration_list), 0) AS penetrations,
    coalesce(len(sitemodel.obstructions), 0) AS obstructions,
    coalesce(list_sum(flatten([
        [len(b.polygon.exteriorring.edges) FOR b IN sitemodel.buildings],
        [len(r.edges) FOR r IN flatten([b.polygon.interiorrings FOR b IN sitemodel.buildings])],
        [len(p.polygon.exteriorring.edges) FOR p IN plane_list],
        [len(r.edges) FOR r IN flatten([p.polygon.interiorrings FOR p IN plane_list])],
        [len(n.ring.edges) FOR n IN penetration_list],
        [len(o.ring.edges) FOR o IN sitemodel.obstructions]
    ])), 0)::BIGINT AS edges
FROM listed
