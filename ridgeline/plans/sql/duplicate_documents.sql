SELECT unnest(keys) AS doc_key, keys[1] AS kept_doc_key, len(keys) AS copies
FROM (
    SELECT list(doc_key ORDER BY received_at, doc_key) AS keys
    FROM roof_models
    GROUP BY id, installationid, datecreated, version, externalsitemodelsourceid, sitemodel
    HAVING count(*) > 1
)
