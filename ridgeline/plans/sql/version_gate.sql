SELECT doc_key, id, version FROM archive_documents
