"""Tests for the exact corpus queries against reference SQL on sample and edge-case data."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lossloom.llm import queries, statements
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    apply_random_edits,
    generate_text,
)

STATEMENTS = {
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
    queries.near_duplicate_classes: statements.NEAR_DUPLICATE_CLASSES_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.common_lines: statements.COMMON_LINES_SQL,
}

# All texts and URLs are synthetic.
ITEMS = [generate_text(1, 20), generate_text(1, 20), "One", "echo, echo", "", None]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f" {'Menu' if i % 2 else 'MENU'}\r\n{apply_random_edits(generate_text(1, 90), i, i % 3)}"
        for i in range(12)
    ),
    *["twice\ntwice"] * 9,
]
URLS = [
    None,
    "",
    "example.org/es/",
    "https://example.org",
    "https://WWW.Example.ORG/es/a?b=/c#d",
    "https://notexample.org/es/",
    "https://example.org:8080/es/",
    "https://example.org/en/12",
    "https://example.com?to=https://example.com/de/",
    "://com/de/",
    "https://É.example.com/fr/\n",
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-corpus")
    tables = {
        "documents": {"doc_id": range(len(TEXTS)), "text": TEXTS},
        "benchmark": {"item_id": range(9, 9 + len(ITEMS)), "text": ITEMS},
        "pages": {
            "page_id": [i // 2 or None for i in range(len(URLS))] * 2,
            "url": URLS * 2,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["small_tables", "odd_corpus"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    result_df = query(spark, folder)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(STATEMENTS[query])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
