"""Brute-force DuckDB reference queries for the corpus results that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
), marked AS (
    SELECT *, content IN (
        SELECT content FROM lines WHERE content <> ''
        GROUP BY content HAVING count(DISTINCT source) >= 10) AS removed
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text
    FROM marked GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
        regexp_extract_all(translate(text, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}'), {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id,
    min(reached) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_TOKENIZED_DOCS = f"""
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words
    FROM documents
"""


def _repeated_ngram_positions_sql(ngram_size: int, partition_by: str) -> str:
    """Build SQL for the word positions covered by an n-gram that repeats within its partition."""
    starts = f"range(1, len(words) - {ngram_size - 2})"
    return f"""
    SELECT DISTINCT doc_id, unnest(range(start, start + {ngram_size})) AS place
    FROM (
        SELECT doc_id, start FROM (
            SELECT doc_id, unnest({starts}) AS start,
                unnest([array_to_string(words[i:i + {ngram_size - 1}], ' ') FOR i IN {starts}]) AS run
            FROM worded)
        QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1)
    """


REPEATED_PASSAGES = f"""
WITH worded AS ({_TOKENIZED_DOCS}), removed AS ({_repeated_ngram_positions_sql(35, "run")}), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place
          FROM worded)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

QUALITY_VERDICTS = rf"""
WITH worded AS ({_TOKENIZED_DOCS}), repeats AS (
    SELECT doc_id, count(*) AS n FROM ({_repeated_ngram_positions_sql(3, "doc_id, run")}) GROUP BY doc_id
), lined AS (
    SELECT *,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM worded
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
        len(regexp_extract_all(text, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters
    FROM lined LEFT JOIN repeats USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (100 * n_dup_lines > 40 * n_lines)::BIGINT
        + 8 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 16 * (word_chars < 3 * n_words)::BIGINT
        + 32 * (word_chars > 10 * n_words)::BIGINT
        + 64 * (100 * n_capitals > 40 * word_chars)::BIGINT
        + 128 * (100 * n_non_letters > 30 * word_chars)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits % 4 > 0 AS base_failed, failure_bits = 0 AS kept, failure_bits, 3 AS policy_version
FROM ledger
"""
