"""DuckDB SQL fragments shared by the queries' reference SQL statements."""

from collections.abc import Sequence

from lossloom.schema import CATEGORICAL, CONTINUOUS


def cells(table: str, columns: Sequence[str], *id_columns: str) -> str:
    """Build an unpivot subquery: ``id_columns``, 1-based ``position``, ``feature``, ``category``."""
    select_prefix = "".join(f"{name}, " for name in id_columns)
    return f"""(
        SELECT {select_prefix}unnest(range(1, {len(columns) + 1})) AS position,
               unnest({list(columns)}) AS feature, unnest([{', '.join(columns)}]) AS category
        FROM {table})"""


def names(columns: Sequence[str]) -> str:
    """Build a subquery with one row per column: 1-based ``position`` and ``feature``."""
    return f"""(
        SELECT unnest(range(1, {len(columns) + 1})) AS position,
               unnest({list(columns)}) AS feature)"""


def category_index(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that indexes each column's non-null values by descending frequency."""
    return f"""(
        SELECT feature, category, count(*) AS row_count,
               (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
                   AS category_index
        FROM {cells(table, columns)} WHERE category IS NOT NULL GROUP BY feature, category)"""


def bucket(value_expr: str) -> str:
    """Build the bucket index expression for a value. Requires ``EXACT_CUTS`` as CTE ``cuts``."""
    return f"(SELECT count(*)::INT FROM cuts WHERE cut_value <= {value_expr})"


FEATURE_ARRAYS = (
    f"[{', '.join(CATEGORICAL)}] AS cats, [{', '.join(CONTINUOUS)}] AS conts"
)

ALL_CLAIMS = """(
    SELECT 'train' AS source, * FROM claims_train
    UNION ALL BY NAME SELECT 'test' AS source, * FROM claims_test)"""

LABELLED = "(SELECT * FROM claims_train WHERE isfinite(loss))"

PORTABLE_HASH = "(((id % 1000003 + 1000003) % 1000003 * 7919) % 1000)"

EXACT_CUTS = f"""(
    SELECT loss AS cut_value, min(i)::INT AS first_percent, max(i)::INT AS last_percent,
           min(below) AS rows_below
    FROM (SELECT loss, row_number() OVER (ORDER BY loss) AS place,
                 rank() OVER (ORDER BY loss) - 1 AS below FROM {LABELLED})
    JOIN (SELECT i, (i * (SELECT count(*) FROM {LABELLED}) + 99) // 100 AS place
          FROM range(1, 100) percents(i)) USING (place)
    GROUP BY loss)"""

ESTIMATE_PAIRS = """(
    SELECT DISTINCT * FROM claim_settlements WHERE isfinite(loss) AND isfinite(estimate))"""

CURRENT_SETTLEMENTS = """(
    SELECT * FROM claim_settlements WHERE id IS NOT NULL AND isfinite(loss)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY settled_at DESC NULLS LAST, settlement_id DESC) = 1)"""

MESSAGES = "(SELECT DISTINCT * FROM claim_feed)"

LATEST_MESSAGES = """(
    SELECT * FROM claim_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1)"""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_CELL_PATTERN = '"(?:[^"]|"")*"|[^",]*'

VALIDATED_LINES = rf"""(
    SELECT *, CASE
        WHEN line_no = 1 OR starts_with(body, 'id,') THEN 'header'
        WHEN body = '' THEN 'blank'
        WHEN NOT regexp_full_match(body, '({_CELL_PATTERN})(,({_CELL_PATTERN}))*') THEN 'bad_quoting'
        WHEN len(cells) <> 132 THEN 'bad_cell_count'
        WHEN regexp_full_match(cells[1], '[0-9]{{1,18}}') IS NOT TRUE THEN 'bad_id'
        WHEN len(list_filter(cells[118:], lambda cell:
            NOT regexp_full_match(cell, '{DECIMAL_PATTERN}')
            OR cell IS NOT NULL AND isfinite(try_cast(cell AS DOUBLE)) IS NOT TRUE)) > 0
            THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM (
        SELECT *, regexp_replace(line_text, '\r$', '') AS body,
               list_transform(regexp_extract_all(body || ',', '({_CELL_PATTERN}),', 1), lambda cell:
                   nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
        FROM claim_csv_lines))"""
