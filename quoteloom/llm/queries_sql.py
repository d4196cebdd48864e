"""DuckDB SQL that states the results of the corpus queries by brute force. The tests compare the two."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, {_ASCII_LOWER} AS content FROM documents)
    WINDOW equal AS (PARTITION BY content)
"""

NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS length FROM worded
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
        FROM placed
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(length - 3, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), pairs AS (
        SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
        FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT pair.doc_id, other_id
        FROM pairs pair JOIN sizes one ON one.doc_id = pair.doc_id JOIN sizes other ON other.doc_id = other_id
        WHERE 100 * common >= 80 * (one.size + other.size - common)
    ), reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT other_id, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, size AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, size
"""

BENCHMARK_LEAKS_SQL = r"""
    WITH worded AS (
        SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark
        )
    ), placed AS (
        SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT is_item, id,
               word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text
                    || ' ' || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text AS shingle
        FROM placed
        WINDOW text AS (PARTITION BY is_item, id ORDER BY place)
    ), items AS (
        SELECT id AS item_id, shingle, count(shingle) OVER (PARTITION BY id) AS item_shingles
        FROM shingles
        WHERE is_item
    )
    SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, item_shingles
    HAVING 100 * count(*) >= 80 * item_shingles
"""
