"""DuckDB SQL reference implementations of selected queries in :mod:`tailrace.llm.queries`."""

BENCHMARK_OVERLAP = r"""
    WITH texts AS (
        SELECT 'document' AS origin, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark),
    split AS (
        SELECT origin, id, regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts),
    placed AS (
        SELECT origin, id, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split),
    ahead AS (
        SELECT *, list(word) OVER (
            PARTITION BY origin, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM placed),
    item_windows AS (
        SELECT DISTINCT id AS item_id, run FROM ahead
        WHERE origin = 'item' AND len(run) = least(n_words, 10)),
    document_windows AS (
        SELECT id, place, run[:width] AS run
        FROM ahead, (SELECT DISTINCT len(run) AS width FROM item_windows)
        WHERE origin = 'document'),
    hits AS (
        SELECT id, count(DISTINCT covered) AS n_hit,
            list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
        FROM (
            SELECT id, item_id, unnest(range(place, place + len(run))) AS covered
            FROM document_windows JOIN item_windows USING (run))
        GROUP BY id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(len(ids), 0) AS n_items,
        sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
        ids IS NOT NULL AS contaminated
    FROM split LEFT JOIN hits USING (id) WHERE origin = 'document'"""

QUALITY_VERDICTS = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS visible,
            regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
        FROM documents),
    ahead AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS run
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM split)),
    repeated AS (
        SELECT * FROM ahead WHERE len(run) = 3
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(visible) AS word_chars,
        len(regexp_extract_all(visible, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        NOT base_failed AND 4 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
            AND word_chars BETWEEN 2 * n_words AND 15 * n_words
            AND 2 * len(regexp_extract_all(visible, '[^\p{L}\p{M}]')) <= word_chars
            AND 2 * len(regexp_extract_all(visible, '\p{Lu}')) <= word_chars AS kept
    FROM split LEFT JOIN covered USING (doc_id)"""

SHARED_LINES = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
        FROM lines),
    shared AS (
        SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
        GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
        sha256(coalesce(
            string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), ''
        )) AS kept_sha256
    FROM keyed LEFT JOIN shared USING (line_key) GROUP BY doc_id"""
