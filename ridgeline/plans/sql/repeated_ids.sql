WITH ids (doc_key, entity, member_id) AS (
    SELECT doc_key, 'plane', plane_id FROM archive_planes
    UNION ALL
    SELECT doc_key, 'penetration', AS_TEXT(penetration.id) FROM archive_penetrations
    UNION ALL
    SELECT doc_key, 'obstruction', obstruction_id FROM archive_obstructions
)
SELECT *, if(member_id IS NULL, 'missing', 'repeated') AS problem, count(*) AS members
FROM ids
GROUP BY doc_key, entity, member_id
HAVING member_id IS NULL OR count(*) > 1
