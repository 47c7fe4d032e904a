SELECT
    doc_key,
    building_no,
    plane_no,
    plane.id AS plane_id,
    plane.roofmaterialtype AS material,
    CASE WHEN pitch < 30 THEN 30 WHEN pitch > 45 THEN 45 ELSE pitch END AS pitch,
    CASE WHEN azimuth < 90 THEN 90 WHEN azimuth > 270 THEN 270 ELSE azimuth END AS azimuth,
    coalesce(list_sum(flatten([
        [len(plane.polygon.exteriorring.edges)],
        [len(r.edges) FOR r IN plane.polygon.interiorrings],
        [len(n.ring.edges) FOR n IN plane.penetrations]
    ])), 0)::BIGINT AS edges
FROM archive_planes
