"""Tests for ordinal regression gradients, parameter recovery and held-out predictions."""

import numpy as np
import pytest

from lossloom.llm.ordinal_regression import (
    SparseRows,
    fit_cumulative_link,
    penalised_loss,
)
from lossloom.llm.quality import fit_quality
from lossloom.operators.small_tables import create_small_table
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

COLUMNS = ("expected_grade", "tail_probability", "selected")


def make_ratings_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, quality int")
    )


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    n_rows, n_cols = matrix.shape
    return SparseRows(
        np.full(n_rows, n_cols), np.tile(np.arange(n_cols), n_rows), matrix.ravel()
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    loss_args = (
        to_sparse_rows(rng.normal(size=(12, 3))),
        np.arange(12) % 4,
        rng.random(12),
        0.1,
    )
    params = rng.normal(size=6)
    loss, gradient = penalised_loss(params, *loss_args)
    numerical_gradient = [
        (penalised_loss(params + 1e-7 * step, *loss_args)[0] - loss) / 1e-7
        for step in np.eye(6)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 2))
    weights = [1.5, -0.7]
    thresholds = [-1.0, 0.2, 2.0]
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_params = fit_cumulative_link(
        to_sparse_rows(features), ranks, np.ones(20_000), 2, 0.0, 100
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.06
    )


def test_predicts_ordinal_grades_on_held_out_data(spark):
    # Synthetic texts: lower grades have more deliberately corrupted words.
    def generate_noisy_text(seed: int, num_corrupted: int) -> str:
        words = generate_text(seed, 60).split()
        return " ".join(
            [
                *(f"{word.upper()}!!" for word in words[:num_corrupted]),
                *words[num_corrupted:],
            ]
        )

    grades = [1, 2, 4, 5]
    corrupted_counts = [60, 30, 8, 0]
    rows = [(i, generate_noisy_text(i, corrupted_counts[i % 4])) for i in range(1000)]
    ratings_df = make_ratings_df(
        spark, [(i, grades[i % 4]) for i in range(800)] + [(None, 1), (1, None)]
    )
    model = fit_quality(documents(spark, rows), ratings_df)
    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()
    held_out = model.score(documents(spark, rows[800:]), min_grade=3).collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id % 4]) for row in held_out])
        < 0.25
    )
    assert np.mean([row.selected == (row.doc_id % 4 >= 2) for row in held_out]) >= 0.98

    edge_case_rows = with_edge_case_rows(text for _, text in rows[:4])
    predictions = (
        model.score(documents(spark, edge_case_rows), min_grade=3)
        .select(*COLUMNS)
        .collect()
    )
    assert len(predictions) == len(edge_case_rows)
    assert all(
        1 <= grade <= 5 and 0 <= tail_prob <= 1 for grade, tail_prob, _ in predictions
    )


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, 1.0, True)), ([(1, 2)], (2.0, 0.0, False))]
)
def test_fewer_than_two_grades_and_empty_table(spark, ratings, expected):
    docs_df = documents(spark, [(1, "some words")])
    model = fit_quality(docs_df, make_ratings_df(spark, ratings))
    assert_same_rows(model.score(docs_df, min_grade=3).select(*COLUMNS), [expected])
    assert model.score(documents(spark, []), min_grade=3).collect() == []
