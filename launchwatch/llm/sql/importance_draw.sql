-- Every document's weight by hashed words towards the benchmark, its noisy score, and its rank in the tenth drawn.
WITH RECURSIVE occurrences AS MATERIALIZED (
    SELECT
        doc_id,
        is_target,
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        )) AS word
    FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
),
-- CRC-32, from its reflected polynomial 0xEDB88320: first the table for single bytes, then each distinct word.
remainders AS (
    SELECT byte, 0 AS bits, byte AS remainder FROM range(256) AS bytes (byte)
    UNION ALL
    SELECT byte, bits + 1, xor(remainder >> 1, (remainder & 1) * 3988292384) FROM remainders WHERE bits < 8
),
checksums AS (
    SELECT DISTINCT word, hex(encode(word)) AS rest, 4294967295::BIGINT AS crc FROM occurrences
    UNION ALL
    SELECT word, rest[3:], xor(crc >> 8, remainder)
    FROM checksums JOIN remainders ON bits = 8 AND byte = xor(crc, ('0x0' || rest[:2])::BIGINT) & 255
    WHERE rest <> ''
),
features AS MATERIALIZED (
    SELECT doc_id, is_target, xor(crc, 4294967295) % 10000 AS bucket
    FROM occurrences JOIN checksums USING (word)
    WHERE rest = ''
),
gains AS (
    SELECT
        bucket,
        floor(1000 * ln(((t + 1) * (sum(s) OVER () + 10000)) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM (
        SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t FROM features GROUP BY 1
    )
),
scored AS (
    SELECT
        doc_id,
        coalesce(n, 0) AS n_features,
        coalesce(floor(total / n), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
        weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM documents
    LEFT JOIN (SELECT doc_id, count(*) AS n, sum(gain) AS total FROM features JOIN gains USING (bucket) GROUP BY 1)
        USING (doc_id)
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored
    WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
