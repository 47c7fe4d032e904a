-- The columns of language_model_scores that follow from word counts. DuckDB has no CRC-32, so it is
-- worked out digit by digit; 3988292384 is its reflected polynomial.
WITH texts AS (
    SELECT
        doc_id,
        xor(4294967295, list_reduce(
            [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
            lambda crc, byte: xor(crc >> 8, list_reduce(
                range(8), lambda c, step: xor(c >> 1, (c & 1) * 3988292384), xor(crc, byte) & 255
            )),
            4294967295
        )) % 7 = 2 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
-- No word is empty, so the empty token is the end.
tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts
),
counts AS MATERIALIZED (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
        AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
