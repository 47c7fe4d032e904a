SELECT
    doc_key,
    obstruction_no,
    len(obstruction.ring.edges)::INTEGER AS edges_before,
    nullif(edges_before, 0) AS edges_after
FROM archive_obstructions
