"""Reference implementations of the exact corpus queries, in DuckDB SQL over the same tables.

The statements compare words and lines directly, without hashing or pruning. They are intended for
small tables, where they define the expected results of ``queries``.
"""

from lossloom.llm.queries import URL_RULES

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lower_ascii(text_expr: str) -> str:
    return f"translate({text_expr}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"


def _tokenize_sql(table: str, id_column: str, text_expr: str, pattern: str) -> str:
    words_expr = f"regexp_extract_all(coalesce({text_expr}, ''), '{pattern}')"
    return f"SELECT {id_column} AS id, {words_expr} AS words FROM {table}"


def _ngrams_sql(table: str, width: int) -> str:
    """Build SQL for each word, its position and the n-gram of up to ``width`` words it starts."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER own" for offset in range(width))
    return f"""
    SELECT id, place, word, n_words, least({width}, n_words - place + 1) AS width,
           concat_ws(' ', {lead_exprs}) AS run
    FROM (
        SELECT serial, id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT row_number() OVER () AS serial, * FROM {table})
    )
    WINDOW own AS (PARTITION BY serial ORDER BY place)"""


BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS ({_tokenize_sql("documents", "doc_id", _lower_ascii("text"), _WORD_TOKEN_PATTERN)}),
items AS ({_tokenize_sql("benchmark", "item_id", _lower_ascii("text"), _WORD_TOKEN_PATTERN)}),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item, width, run FROM ({_ngrams_sql("items", 13)})
    WHERE width = least(13, n_words)
),
probes AS (
    SELECT id, place, wanted.width,
           array_to_string(string_split(run, ' ')[1:wanted.width], ' ') AS run
    FROM ({_ngrams_sql("texts", 13)}) AS runs
    JOIN (SELECT DISTINCT width FROM windows) AS wanted ON wanted.width <= runs.width
),
hits AS (
    SELECT id, item, unnest(range(place, place + width)) AS place
    FROM probes JOIN windows USING (width, run)
),
totals AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id)
"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
addresses AS (
    SELECT page_id, {_lower_ascii("parts.host")} AS host, parts.path AS path,
           row_number() OVER () AS place
    FROM (
        SELECT page_id,
               regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts
        FROM pages
    )
)
SELECT page_id, addresses.host, addresses.path, rules.host || rules.path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules
  ON ends_with('.' || addresses.host, '.' || rules.host) AND starts_with(addresses.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS ({_tokenize_sql("documents", "doc_id", _lower_ascii("text"), _WHITESPACE_TOKEN_PATTERN)}),
shingles AS (SELECT DISTINCT id, run FROM ({_ngrams_sql("texts", 5)}) WHERE width = least(5, n_words)),
sized AS (SELECT id, run, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT one.id, other.id AS other
    FROM sized AS one JOIN sized AS other ON one.run = other.run AND one.id <> other.id
    GROUP BY one.id, other.id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached(id, other) AS (
    SELECT id, id FROM texts
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id AS doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.id = reached.id) AS n_shingles,
       min(other) AS component_id,
       (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
FROM reached GROUP BY id
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS ({_tokenize_sql("documents", "doc_id", "text", _WHITESPACE_TOKEN_PATTERN)}),
runs AS ({_ngrams_sql("texts", 35)}),
repeated AS (
    SELECT id, place FROM runs WHERE width = 35 QUALIFY count(*) OVER (PARTITION BY run) > 1
),
removed AS (SELECT id, unnest(range(place, place + 35)) AS place FROM repeated),
rest AS (
    SELECT id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM runs ANTI JOIN removed USING (id, place) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (id)
"""

COMMON_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *,
           regexp_replace({_lower_ascii("line")}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
spread AS (SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS common FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), ''))
           AS kept_sha256
FROM keyed JOIN spread USING (key) GROUP BY doc_id
"""
