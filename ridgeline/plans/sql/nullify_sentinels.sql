SELECT doc_key, document_id, installation_id, date_created, AS_TEXT(version) AS version, source_id
FROM archive_rows
