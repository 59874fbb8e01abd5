"""Reference SQL, in DuckDB's dialect, for the reports that have exact results.

The tests validate the reports against these queries, which are not designed to scale.
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, text_sha256
FROM digests
WINDOW equal AS (PARTITION BY text_sha256)
"""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, size = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
              AS repeated
    FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

LICENSE_NAMES_SQL = r"""
WITH names(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')),
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM documents),
words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) - 1 AS place FROM split),
ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next_words
    FROM words),
places AS (SELECT * FROM ahead JOIN names ON starts_with(next_words, phrase || ' '))
SELECT doc_id, any_value(len(list)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
