"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.operators.small_tables import create_small_table

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Émile émile \N{NO-BREAK SPACE} ß İ \N{KELVIN SIGN} 漢字 \N{GRINNING FACE}",
    "nul\0byte \x1c sep\x85 line\u2028end",
    "...",
    "x" * 300_000,
    "echo " * 5000,
    " ".join(f"long{number}" for number in range(100_000)),
)

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "text_hash",
        "record",
        "facts",
        "findings",
        "result",
        "original",
        "calibration",
    ),
    *(
        "n_words",
        "n_lines",
        "kept_text",
        "clean_text",
        "license",
        "ids",
        "score",
        "selected",
    ),
    *(
        "label",
        "weight",
        "size",
        "node",
        "host",
        "vector",
        "language",
        "threshold",
        "a.b`c",
    ),
    *("key", "short_form", "rare", "chunk", "place", "row", "may_hit"),
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Build (id, text) rows, adding edge-case texts, duplicate rows, and duplicate or null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -3))
    return [
        *rows,
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (None, "no id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and all conflicting columns."""
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, text string").repartition(3)
    )


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    def count_rows(rows: Iterable[Sequence]) -> Counter:
        return Counter(repr(tuple(row)) for row in rows)

    actual_counts = count_rows(actual_df.collect())
    expected_counts = count_rows(expected)
    assert (
        [row[:200] for row in actual_counts - expected_counts]
        == [row[:200] for row in expected_counts - actual_counts]
        == []
    )


def prepend_row_ids(rows: Sequence[tuple], results: Iterable[tuple]) -> list[tuple]:
    """Prepend each row's id to its result tuple."""
    return [(row[0], *result) for row, result in zip(rows, results, strict=True)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
