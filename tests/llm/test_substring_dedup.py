"""Test seed-and-extend substring deduplication against brute-force window counting."""

import pytest

from lossloom.llm.substring_dedup import remove_repeats
from lossloom.operators import joins
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    prepend_row_ids,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def assert_matches_brute_force(spark, rows, window, anchor):
    result_df = remove_repeats(documents(spark, rows), window, anchor).select(*COLUMNS)
    assert_same_rows(
        result_df,
        prepend_row_ids(
            rows,
            brute_force.remove_repeated_substrings([text for _, text in rows], window),
        ),
    )


def test_passages_near_length_threshold_match_brute_force(spark):
    passage = generate_text(1, 90).split()
    texts = [
        *(
            f"{generate_text(10 + i, i)} {' '.join(passage[i : i + 30 + i])} end{i}"
            for i in range(30)
        ),
        *(apply_random_edits(generate_text(2, 300), i, 4) for i in range(6)),
        *(
            f"a{i} {generate_text(3 + length, length)} b{i}"
            for i in range(2)
            for length in (34, 35, 36)
        ),
        f"{generate_text(4, 40)} between {generate_text(4, 40)}",
        generate_text(5, 50),
        generate_text(5, 50).upper(),
        "ping pong " * 18,
        "tick tock " * 19,
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 35, 12)


@pytest.mark.parametrize("window, anchor", [(7, 2), (6, 12)])
def test_small_vocabulary_with_broadcast_disabled(spark, monkeypatch, window, anchor):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_brute_force(
        spark, [(i, generate_text(i, i, 4)) for i in range(80)], window, anchor
    )


def test_overlapping_matches_form_maximal_repeats(spark):
    rows = [(1, "x a b c d e y a b c"), (2, "c  d\ne z")]
    result_df = remove_repeats(documents(spark, rows), 3, 2)
    assert_same_rows(
        result_df.select(
            "doc_id", "repeats.start", "repeats.end", "kept_text", "facts"
        ),
        [(1, [1, 7], [6, 10], "x y", "extra"), (2, [0], [3], "z", "extra")],
    )


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
