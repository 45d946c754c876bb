"""Tests for minimal perfect hashing, and for line deduplication against brute-force counts."""

import random

import numpy as np
import pytest

from lossloom.llm import line_dedup
from lossloom.llm.line_dedup import build_line_index, drop_common_lines
from lossloom.llm.perfect_hash import CountTable
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    prepend_row_ids,
    documents,
    with_edge_case_rows,
)

COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


@pytest.mark.parametrize("size", [1, 2, 64, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(size):
    keys, unknown_keys = np.random.default_rng(size).integers(
        -(2**63), 2**63, (2, size, 2)
    )
    table = CountTable.build(keys, np.arange(size) + 1)
    assert sorted(table.slots(keys)) == list(range(size))
    assert table.counts_of(keys).tolist() == list(range(1, size + 1))
    assert not table.counts_of(unknown_keys).any()
    assert table.level_bits.sum() <= 3.5 * size + 512


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_line_dedup_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 3)
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 40)
    rng = random.Random(1)
    templates = ["line {}", " LINE {}\r", "line  {}", "É{}", "é{}", "", " \t", "hot"]
    texts = [
        "\n".join(rng.choice(templates).format(rng.randrange(12)) for _ in range(8))
        for _ in range(120)
    ]
    rows = with_edge_case_rows([*texts, *["nine\nten"] * 9, "ten\n", "own\n" * 50])
    result_df = drop_common_lines(documents(spark, rows)).select(*COLUMNS)
    assert_same_rows(
        result_df,
        prepend_row_ids(
            rows, brute_force.remove_common_lines([text for _, text in rows])
        ),
    )


def test_saved_index_is_reusable_with_other_documents_and_thresholds(spark, tmp_path):
    path = str(tmp_path / "index")
    build_line_index(
        documents(spark, enumerate(["a\nb", "a\nb", "a\nc"]))
    ).write.parquet(path)
    result_df = drop_common_lines(
        documents(spark, [(1, "A\nb\nc\nd")]), 3, spark.read.parquet(path)
    )
    assert_same_rows(
        result_df.select(*COLUMNS, "result"), [(1, 4, 1, "b\nc\nd", "extra")]
    )


def test_empty_table_and_empty_index(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
    assert_same_rows(
        drop_common_lines(documents(spark, [(1, "a")])).select(*COLUMNS),
        [(1, 1, 0, "a")],
    )
