"""Tests for vantage-point tree k-NN search against a brute-force reference."""

import numpy as np
import pytest

from lossloom.llm import neighbours
from lossloom.llm.neighbours import build_index, nearest_neighbours, recall
from lossloom.llm.vantage_tree import KnnSearch, VantageTree
from lossloom.operators.small_tables import create_small_table
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def test_unrelaxed_search_is_exact_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 1500)
    points = np.random.default_rng(1).normal(size=(1800, 4))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    index_df = build_index(df)
    queries_df = df.filter("vec_id % 2 = 0")
    exact_df = nearest_neighbours(index_df, queries_df, relaxation=1)
    actual = sorted(exact_df.collect())
    expected = brute_force.neighbours(vectors, range(0, 1800, 2))
    assert index_df.count() == 5
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )
    assert recall(nearest_neighbours(index_df, queries_df), exact_df) >= 0.9


def test_relaxation_reduces_comparisons_within_approximation_bound():
    points = np.random.default_rng(2).normal(size=(20_000, 6))
    ids = np.arange(20_000)
    tree = VantageTree.build(ids, points)
    exact, default, relaxed = (
        KnnSearch(tree, ids[:200], points[:200], 5).run(factor)
        for factor in (1, 1.5, 4)
    )
    expected = brute_force.neighbours(dict(enumerate(points)), range(200))
    assert exact.ids.ravel().tolist() == [row[2] for row in expected]
    assert (
        relaxed.comparisons
        < default.comparisons
        < exact.comparisons
        < 0.15 * 200 * 20_000
    )
    assert (np.sqrt(1 - relaxed.scores) <= 4 * np.sqrt(1 - exact.scores)).all()
    assert np.mean([np.isin(*pair) for pair in zip(exact.ids, default.ids)]) >= 0.9


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (2, [5.0, 5.0]),
        (3, [1.0]),
    ]
    df = embeddings(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1.0, 1.0])]
    )
    assert_same_rows(
        nearest_neighbours(build_index(df), df), [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    )


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, [(1, [1.0])])
    assert nearest_neighbours(build_index(empty_df), non_empty_df).collect() == []
    assert nearest_neighbours(build_index(non_empty_df), empty_df).collect() == []
