archive_input AS (SELECT * FROM roof_models)
