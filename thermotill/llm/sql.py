"""DuckDB reference implementations for testing the queries that can be expressed in SQL."""

EXACT_COPIES = """
    WITH normalized AS (
        SELECT doc_id, translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
        FROM documents)
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
    FROM normalized
    WINDOW copies AS (PARTITION BY content)"""

QUALITY_VERDICTS = r"""
    WITH texts AS (
        SELECT doc_id, source, coalesce(text, '') AS content,
               regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    numbered AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    triples AS (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple
        FROM numbered
        WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (FROM triples WHERE triple IS NOT NULL
              QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
        GROUP BY doc_id),
    lines AS (
        SELECT *, regexp_extract_all(
            regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normalized
        FROM (SELECT doc_id, source, unnest(string_split(content, chr(10))) AS line FROM texts)
        WHERE len(normalized) > 0),
    per_document AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_twice,
               count(*) FILTER (is_frequent) AS n_lines_gone,
               sum(len(normalized)) FILTER (is_frequent) AS n_words_gone
        FROM (
            SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalized) > least(100,
                greatest(5, count(DISTINCT doc_id) OVER (PARTITION BY source) / 50)) AS is_frequent
            FROM lines)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_twice, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           NOT base_failed AND 2 * coalesce(n_words_gone, 0) <= n_words AS kept,
           coalesce(n_lines_gone, 0) AS n_removed_lines,
           coalesce(n_words_gone, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)"""
