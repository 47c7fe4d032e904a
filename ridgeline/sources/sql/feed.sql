-- Each delivery once, with its id as doc_key.
feed_input AS (
    SELECT delivery_id AS doc_key, * EXCLUDE (delivery_id)
    FROM roof_updates
    QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1
)
