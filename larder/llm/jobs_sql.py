"""Brute-force DuckDB reference queries that the tests compare against some of the jobs in :mod:`larder.llm.jobs`."""

import string

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BENCHMARK_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def _tokenize_sql(table: str, text_expr: str, word_pattern: str) -> str:
    return f"(SELECT *, regexp_extract_all(coalesce({text_expr}, ''), '{word_pattern}') AS words FROM {table})"


def _ngrams_sql(table: str, key: str, width: str) -> str:
    """Build a subquery with one row per n-gram of ``width`` words: its text (``phrase``) and start offset (``place``)."""
    return f"""(
    SELECT {key}, width, unnest(range(len(phrases))) AS place, unnest(phrases) AS phrase
    FROM (
        SELECT {key}, {width} AS width,
            [array_to_string(words[n + 1:n + {width}], ' ') FOR n IN range(len(words) - {width} + 1)] AS phrases
        FROM {table} WHERE len(words) > 0))"""


# The columns of ``perplexity_filter`` that do not depend on a language model.
BASE_RULES_SQL = f"""
WITH texts AS {_tokenize_sql("documents", "text", _WORD_PATTERN)},
repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS word_no
        FROM (FROM {_ngrams_sql("texts", "doc_id", "8")} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    coalesce(len(regexp_extract_all(text, '[#*$%&|<>]')), 0) AS n_symbols,
    coalesce(len(lines) - len(list_distinct(lines)), 0) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM (SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines FROM texts)
LEFT JOIN repeats USING (doc_id)"""

ARCHIVE_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(original < page_id, 'revisit', 'response') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        if(payload_bytes < 100, page_id, min(page_id) OVER (PARTITION BY html)) AS original
    FROM pages)"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS {_tokenize_sql("documents", _LOWERCASE_TEXT_SQL, _BENCHMARK_WORD_PATTERN)},
sought AS {_ngrams_sql(_tokenize_sql("benchmark", _LOWERCASE_TEXT_SQL, _BENCHMARK_WORD_PATTERN), "item_id", "least(len(words), 10)")},
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(found.place, found.place + width)) AS word_no
        FROM {_ngrams_sql("texts, (SELECT DISTINCT width AS wanted FROM sought)", "doc_id", "wanted")} AS found
        JOIN sought USING (width, phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT doc_id, phrase, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (
        SELECT DISTINCT doc_id, phrase
        FROM {_ngrams_sql(_tokenize_sql("documents", _LOWERCASE_TEXT_SQL, _WORD_PATTERN), "doc_id", "least(len(words), 4)")})),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM shingles AS a JOIN shingles AS b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id)
GROUP BY doc_id"""
