"""DuckDB reference SQL for the implementation-independent columns of the corpus queries."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed"""

WORD_COUNTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_EXPR} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)"""

PAGE_REVISITS_SQL = """
WITH grouped AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes, if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM grouped"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_EXPR}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents"""
