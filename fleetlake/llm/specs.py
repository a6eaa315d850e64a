"""Reference DuckDB SQL that defines the expected query results. Not designed to scale.

The SQL compares words, lines and bytes directly, so it also verifies that hashing, bucketing and
anchors do not affect the results. Ids may not be unique, so rows are keyed by row number.
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id) AS n, doc_id, text
    FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS text FROM documents)
), bytes AS (
    SELECT n, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
    FROM (SELECT n, regexp_extract_all(hex(text), '..') AS pairs FROM texts)
), windows AS (
    SELECT n, unnest(strings) AS string, generate_subscripts(strings, 1) AS place
    FROM (
        SELECT n, [data[i:i + 99] FOR i IN range(1, octet_length(data) - 98)] AS strings
        FROM (SELECT n, encode(text) AS data FROM texts)
    )
), copies AS (
    SELECT n, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY string ORDER BY n, place) > 1
), marked AS (
    SELECT b.*, coalesce(b.place < c.place + 100, false) AS removed
    FROM bytes b ASOF LEFT JOIN copies c ON b.n = c.n AND b.place >= c.place
), runs AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY n ORDER BY place) AS continues FROM marked
), totals AS (
    SELECT n, count_if(removed) AS n_removed, count_if(removed AND NOT continues) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM runs GROUP BY n
)
SELECT d.doc_id, strlen(t.text) AS n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed,
    coalesce(n_spans, 0)::BIGINT AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM documents d
JOIN texts t ON t.doc_id IS NOT DISTINCT FROM d.doc_id AND t.text = coalesce(d.text, '')
LEFT JOIN totals USING (n)
"""

DOCUMENT_QUALITY_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, dense_rank() OVER (ORDER BY text) AS wording, *,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT n, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM (SELECT n, [words[i:i + 4] FOR i IN range(1, len(words) - 3)] AS runs FROM texts)
), repeats AS (
    SELECT n, count(DISTINCT place) AS repeat_words
    FROM (
        SELECT n, unnest(range(place, place + 5)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, run) > 1)
    ) GROUP BY n
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_replace(
            regexp_replace(lower(line), '[[:punct:]\x20\x09-\x0D]', '', 'g'), '[1-9]', '0', 'g'
        ) AS normal
    FROM (SELECT n, wording, host, unnest(string_split(text, chr(10))) AS line FROM texts)
), hosts AS (
    SELECT host, count(DISTINCT wording) AS host_docs FROM texts GROUP BY host
), common AS (
    SELECT host, normal, true AS is_common FROM lines JOIN hosts USING (host) WHERE normal <> ''
    GROUP BY host, normal, host_docs HAVING count(DISTINCT wording) > greatest(5, 0.01 * host_docs)
), line_totals AS (
    SELECT n, count(*) - count(DISTINCT line) AS dup_lines,
        sum(line_words) FILTER (is_common) AS lost_words
    FROM lines LEFT JOIN common USING (host, normal) WHERE line_words > 0 GROUP BY n
), cuts AS (
    SELECT n, count(*) AS cut_lines FROM lines JOIN common USING (host, normal) GROUP BY n
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        (n_words - coalesce(lost_words, 0))::BIGINT AS n_words_left,
        coalesce(cut_lines, 0) AS n_removed_lines
    FROM texts LEFT JOIN repeats USING (n) LEFT JOIN line_totals USING (n) LEFT JOIN cuts USING (n)
)
SELECT * EXCLUDE (n_words_left, n_removed_lines),
    NOT base_failed AND n_words_left >= greatest(10, 0.2 * n_words) AS kept,
    n_words_left, n_removed_lines
FROM measured
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, list_distinct([
        words[i:i + 2] FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM texts
), members AS (
    SELECT n, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.n, b.n AS partner FROM members a JOIN members b USING (shingle) WHERE a.n <> b.n
    GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(n, reached_id) AS (
    SELECT n, doc_id FROM sets
    UNION
    SELECT partner, reached_id FROM reached JOIN links USING (n)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT n, min(reached_id) AS component_id FROM reached GROUP BY n) USING (n)
"""
