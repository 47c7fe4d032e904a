SELECT doc_key, building_no, plane_no, count(*)::INTEGER AS penetrations
FROM archive_penetrations
GROUP BY ALL
