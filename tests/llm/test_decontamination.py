"""Tests for benchmark decontamination against a brute-force reference."""

from collections import defaultdict

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from lossloom.llm import decontamination
from lossloom.llm.decontamination import ContaminationThresholds, find_contamination
from lossloom.llm.suffix_automaton import SuffixAutomaton
from lossloom.llm.window_filter import WindowFilter
from lossloom.llm.words import PUNCTUATION, Words
from lossloom.operators.small_tables import create_small_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    prepend_row_ids,
    documents,
    generate_text,
    with_edge_case_rows,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
LONG_ITEM = generate_text(1, 40)
ITEMS = [
    (2, LONG_ITEM),
    (2, LONG_ITEM),
    (10, f"{generate_text(2, 5)} {LONG_ITEM[:120]}"),
    (11, "Who, WROTE it?"),
    (12, "one"),
    (13, "echo " * 20),
    (14, None),
    (15, "?!"),
    (None, "no id"),
]


def benchmark(spark, items):
    return create_small_table(spark, items, "item_id long, text string")


@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=25),
    st.integers(1, 5),
)
def test_automaton_finds_all_windows_and_longest_match(items, text, window):
    expected = {}
    for item_id, words in enumerate(items):
        length = min(window, len(words))
        for start in range(len(text) - length + 1) if words else ():
            if text[start : start + length] in words:
                expected.setdefault((start, start + length), set()).add(item_id)
    matches = list(SuffixAutomaton(list(enumerate(items)), window).occurrences(text))
    assert {(start, end): item_ids for start, end, _, item_ids in matches} == expected
    for _, end, match_length, _ in matches:
        starts = (
            start
            for start in range(end)
            if any(text[start:end] in item for item in items)
        )
        assert match_length == end - min(starts)


@given(
    st.lists(st.text("abc", max_size=7).map(" ".join), max_size=5),
    st.lists(st.text("abcd", max_size=12).map(" ".join), max_size=4),
    st.integers(1, 6),
)
@example(["b", "a b c c"], ["d a b d", "a b c", "", "b"], 4)
def test_matcher_finds_all_matching_spans(item_texts, texts, window):
    items = [Row(id=str(i), text=text) for i, text in enumerate(item_texts)]
    words = Words([text.encode() for text in texts], PUNCTUATION, lower=True)
    hits_by_row = defaultdict(decontamination._Hits)
    decontamination._Matcher(items, window).add_hits(words, hits_by_row)
    for row, (_, n_hit, item_ids, _) in enumerate(
        brute_force.contamination(texts, items, window)
    ):
        hit_positions = {
            position for span in hits_by_row[row].spans for position in range(*span)
        }
        assert (len(hit_positions), sorted(hits_by_row[row].items)) == (n_hit, item_ids)


def test_finds_single_word_item_within_partial_match_of_longer_item(spark):
    benchmark_df = benchmark(
        spark,
        [(1, "paris"), (2, f"{generate_text(1, 6)} in paris {generate_text(2, 6)}")],
    )
    result_df = find_contamination(
        documents(spark, [(1, "we met in paris today")]), benchmark_df
    )
    assert_same_rows(
        result_df.select(*COLUMNS, "clean_text"),
        [(1, 5, 1, ["1"], True, "we met in  today")],
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_hits_match_brute_force_with_and_without_sharding(spark, automaton_bytes):
    words = LONG_ITEM.split()
    rows = with_edge_case_rows(
        [
            f"{generate_text(3, 30)} {LONG_ITEM.upper()}, who wrote it",
            " ".join([*words[:12], "gap", *words[12:24]]),
            f"{generate_text(4, 247)} {'-'.join(words[20:33])}",
            f"{generate_text(4, 248)} {'-'.join(words[20:33])}",
            " ".join(words[:7]),
            " ".join(words[7:14]),
        ]
    )
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, ITEMS), automaton_bytes=automaton_bytes
    )
    expected = brute_force.contamination([text for _, text in rows], ITEMS)
    assert [result[3] for result in expected[:4]] == [True, False, True, False]
    assert_same_rows(result_df.select(*COLUMNS), prepend_row_ids(rows, expected))


@given(
    st.lists(st.text("aB ,", max_size=12), max_size=4),
    st.lists(st.text("Ab .", max_size=20), max_size=6),
    st.integers(1, 4),
)
def test_oversized_window_filter_agrees_with_automaton(items, texts, window):
    def tokenize(text: str) -> list[str]:
        return text.lower().replace(",", " ").replace(".", " ").split()

    automaton = SuffixAutomaton(list(enumerate(map(tokenize, items))), window)
    window_filter = WindowFilter(window, 4096)
    window_filter.add([item.encode() for item in items])
    candidate_mask = window_filter.may_hit([text.encode() for text in texts]).tolist()
    assert candidate_mask == [
        any(automaton.occurrences(tokenize(text))) for text in texts
    ]


def test_window_filter_at_capacity_has_low_false_positive_rate():
    window_filter = WindowFilter(13, 3 * 20_000)
    window_filter.add([generate_text(0, 20_000).encode()])
    assert (
        window_filter.may_hit(
            [generate_text(i, 500).encode() for i in range(1, 501)]
        ).mean()
        < 0.03
    )


@pytest.mark.parametrize(("per_scan", "scans"), [(32, 2), (3, 3)])
def test_multiple_automata_share_document_scans(spark, monkeypatch, per_scan, scans):
    monkeypatch.setattr(decontamination, "AUTOMATA_PER_SCAN", per_scan)
    items = [(i, generate_text(i, 30)) for i in range(6)]
    rows = list(
        enumerate(
            f"{generate_text(i, 20)} {generate_text(i + 2, 14)}" for i in range(10)
        )
    )
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_reads(texts):
        rows_read.add(len(texts))
        return texts

    instrumented_df = documents(spark, rows).withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    result_df = find_contamination(
        instrumented_df, benchmark(spark, items), automaton_bytes=150
    )
    expected = brute_force.contamination([text for _, text in rows], items)
    assert_same_rows(result_df.select(*COLUMNS), prepend_row_ids(rows, expected))
    assert rows_read.value == scans * len(rows)


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    benchmark_df = benchmark(spark, [(1, "a b c d e"), (2, "x y")])
    rows = [
        (1, "É: A, b; c d! z z z z z z z x y"),
        (2, "z (x y)."),
        (3, "z"),
        (4, None),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark_df, ContaminationThresholds(3, 4, 50)
    )
    assert_same_rows(
        result_df.select(
            "doc_id", "spans.start", "spans.end", "longest_match", "clean_text", "facts"
        ),
        [
            (1, [1, 12], [5, 14], 4, "É: ! z z z z z z z x y", "extra"),
            (2, [1], [3], 2, "z ().", "extra"),
            (3, [], [], 0, "z", "extra"),
            (4, [], [], 0, None, "extra"),
        ],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "one two")]), benchmark(spark, [])
    )
    assert_same_rows(result_df.select(*COLUMNS), [(1, 2, 0, [], False)])
