"""Tests for the prefix-tree Jaccard similarity join against an all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossloom.llm import set_links
from lossloom.llm.components import connected_components
from lossloom.llm.frames import salted_join
from lossloom.llm.jaccard_join import drop_near_duplicates, similarity_classes
from lossloom.llm.prefix_tree import OrderedSets, PrefixTree
from lossloom.operators.small_tables import create_small_table
from lossloom.workspace import ScratchFolder
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)

SETS = st.lists(
    st.sets(st.sampled_from([0, 1, 2, 3, 62, 63, 64, 65, 127, 128])),
    min_size=1,
    max_size=12,
)


def make_clustered_texts() -> list[str]:
    """Generate near duplicates, overlapping windows, shared boilerplate and boundary cases."""
    near_duplicates = [
        apply_random_edits(generate_text(i % 6, 120), i, i // 6 % 5) for i in range(150)
    ]
    sliding_windows = [
        " ".join(generate_text(7, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    boilerplate = [
        f"{generate_text(8, 60)} {generate_text(100 + i, i)}" for i in range(25)
    ]
    boundary_cases = [
        " ".join(generate_text(9, 104).split()[:length]) for length in (104, 84, 67)
    ]
    return [
        *near_duplicates,
        *sliding_windows,
        *boilerplate,
        *boundary_cases,
        "a b",
        "A\tb",
        "a b c",
    ]


@settings(deadline=None)
@given(SETS, SETS, st.sampled_from(["1/3", "4/5", "1"]))
def test_prefix_tree_matches_brute_force(indexed_sets, probe_sets, threshold):
    def to_ordered_sets(sets: list[set]) -> OrderedSets:
        sizes = np.array([len(tokens) or 1 for tokens in sets])
        return OrderedSets([np.array(sorted(tokens), int) for tokens in sets], sizes)

    matches = PrefixTree(to_ordered_sets(indexed_sets), 129).matches(
        to_ordered_sets(probe_sets), Fraction(threshold)
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, left in enumerate(indexed_sets)
        for probe_id, right in enumerate(probe_sets)
        if left & right and len(left & right) >= Fraction(threshold) * len(left | right)
    ]


def test_components_and_degrees_match_brute_force(spark):
    rows = with_edge_case_rows(make_clustered_texts())
    assert_same_rows(
        similarity_classes(documents(spark, rows)),
        brute_force.find_jaccard_components(rows),
    )


def test_small_block_and_cluster_limits_preserve_all_edges(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(set_links, "CROWD_SETS", 4)
    texts = [
        *make_clustered_texts(),
        *(generate_text(i, 9, 4) for i in range(150)),
        *[generate_text(0, 120)] * 200,
    ]
    rows = list(enumerate(texts))
    result_df = similarity_classes(documents(spark, rows), 0.55, 2)
    assert_same_rows(result_df, brute_force.find_jaccard_components(rows, "0.55", 2))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = set_links._tiles

    def spy_on_tiles(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(set_links, "_tiles", spy_on_tiles)
    words = generate_text(1, 200).split()
    near_duplicates = [
        " ".join([*words[: i % 200], f"x{i}", *words[i % 200 + 1 :]])
        for i in range(3000)
    ]
    result_df = similarity_classes(documents(spark, enumerate(near_duplicates)))
    assert_same_rows(result_df, [(i, 196, 0, 2999) for i in range(3000)])
    assert tile_row_counts[0] < 3000


def test_deduplication_keeps_one_row_per_component(spark, monkeypatch):
    monkeypatch.setattr(set_links, "CROWD_SETS", 4)
    rows = with_edge_case_rows(make_clustered_texts())
    components = brute_force.find_jaccard_components(rows)
    singletons = [(doc_id,) for doc_id, _, _, degree in components if not degree]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.columns == documents(spark, rows).columns
    remaining = [tuple(row) for row in deduped_df.select("doc_id", "text").collect()]
    assert not any(
        degree for *_, degree in brute_force.find_jaccard_components(remaining)
    )
    assert {doc_id for doc_id, _ in remaining} == {
        component for _, _, component, _ in components
    }
    assert len(remaining) > len(singletons)


def test_empty_table(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_long_chains(spark, shuffled):
    nodes = random.Random(3).sample(range(90), 90) if shuffled else list(range(90))
    chains = nodes[:60], nodes[60:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (5, 5),
        (None, 1),
    ]
    with ScratchFolder(spark, "test") as scratch:
        result_df = connected_components(
            create_small_table(spark, edges, "a long, b long"), scratch
        )
        expected = [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ]
        assert_same_rows(result_df, expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    lookup_df = (
        skewed_df.filter("key < 29000").groupBy("key").agg(F.count("*").alias("weight"))
    )
    with ScratchFolder(spark, "test") as scratch:
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], scratch, "left")
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("weight"))
            .collect()
        )
    assert sum(row[1] for row in partition_counts) == 30_000
    assert sum(row[2] for row in partition_counts) == 29_333
    assert max(row[1] for row in partition_counts) < 7500
