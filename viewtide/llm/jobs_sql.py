"""DuckDB reference queries for the exact corpus jobs, written for readability rather than performance."""

import string

_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_SPACE = r"[^\x20\x09-\x0D]+"


def _words(table: str, pattern: str) -> str:
    lowered = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"SELECT *, regexp_extract_all({lowered}, '{pattern}') AS words FROM {table}"


# The ``license_scan`` columns that cover the four common license family names.
LICENSE_NAME_POSITIONS = f"""
    WITH texts AS ({_words("documents", _ALPHANUMERIC)}),
    names (label, wording) AS (VALUES
        ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
        ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])),
    places AS (
        SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(wording)] = wording]) AS word
        FROM texts, names)
    SELECT doc_id, len(words) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS ({_words("documents", _ALPHANUMERIC)}),
    items AS (SELECT *, least(len(words), 13) AS width FROM ({_words("benchmark", _ALPHANUMERIC)}) WHERE width > 0),
    phrases AS (
        SELECT item_id::VARCHAR AS item,
            unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
        FROM items),
    runs AS (
        SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
            unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
        FROM texts, (SELECT DISTINCT width FROM items)),
    hits AS (SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM runs JOIN phrases USING (phrase)),
    gathered AS (
        SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
            list(DISTINCT word) AS hit
        FROM texts LEFT JOIN hits USING (doc_id) GROUP BY ALL)
    SELECT * EXCLUDE hit, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
        len([word FOR word IN hit IF NOT list_contains(hit, word - 1)]) AS n_spans
    FROM gathered
"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
        FROM ({_words("documents", _NON_SPACE)})),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached (doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT other, origin FROM reached JOIN links ON doc_id = one)
    SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
    FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

BOILERPLATE_FREE_TEXTS = """
    WITH pages AS (
        SELECT *, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS total FROM documents),
    lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM (SELECT doc_id, source, total, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM pages)),
    judged AS (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS holders,
            content <> '' AND holders >= 4 AND 20 * holders > total AS goes
        FROM lines),
    rebuilt AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
            count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped
        FROM judged GROUP BY doc_id)
    SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
    FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
