SELECT
    doc_key,
    list_name,
    count(*) FILTER (size IS NULL) AS null_lists,
    count(*) FILTER (size = 0) AS empty_lists,
    count(*) FILTER (size > 0) AS filled_lists,
    null_lists = 0 AS all_present,
    null_lists + empty_lists = 0 AS all_filled
FROM (
    SELECT
        doc_key,
        unnest(['exterior_edges', 'interior_rings', 'penetrations']) AS list_name,
        unnest([
            len(plane.polygon.exteriorring.edges),
            len(plane.polygon.interiorrings),
            len(plane.penetrations)
        ]) AS size
    FROM archive_planes
)
GROUP BY doc_key, list_name
