"""Exact Jaccard self-join of word-shingle sets using prefix trees.

1. Deduplicate identical sets into one node, so exact duplicates are never compared.
2. Prune sets that have too many unshared shingles to match any other set.
3. Sort the shingles of the remaining sets in one global order, rarest first.
4. Compare sets that share a prefix shingle in a prefix tree (``set_links``), which returns
   spanning forests and link counts instead of pairs.
5. Merge the forests into connected components.

Shingles are compared by 64-bit hashes, and sets by 128-bit hashes.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.llm.arrays import element_indices, to_list_array, sorted_distinct
from lossloom.llm.components import connected_components
from lossloom.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    quoted_col,
    map_text_batches,
    salted_join,
    join_document_attributes,
)
from lossloom.llm.set_links import link_forests
from lossloom.llm.words import Words
from lossloom.operators.joins import with_join_hint
from lossloom.workspace import ScratchFolder, checkpoint_rows

# The prefilter samples this multiple of the fraction of a set that a match may be missing.
_PREFILTER_MARGIN = 1.6
_SET_KEY = ["high", "low"]


def _shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    counts, hashes = Words(texts, lower=True).window_hashes(shingle_words)
    return [
        sorted_distinct(doc_hashes)
        for doc_hashes in np.split(hashes, np.cumsum(counts))[:-1]
    ]


def _sets_to_list_array(sets: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array([len(shingles) for shingles in sets], np.concatenate(sets))


def _summarize_shingles(text: str, shingle_words: int, threshold: Fraction) -> Column:
    """Compute each set's hash, size and shingles within the prefilter's hash range."""
    sample_fraction = min(1.0, _PREFILTER_MARGIN * float(1 - threshold))
    max_sampled_hash = max(int(sample_fraction * 2**64) - 1, 0) - 2**63

    def summarize_batch(texts: list[bytes]) -> Sequence:
        sets = _shingle_sets(texts, shingle_words)
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8")
        samples = [
            shingles[: shingles.searchsorted(max_sampled_hash, "right")]
            for shingles in sets
        ]
        return (
            digests[0::2],
            digests[1::2],
            [len(shingles) for shingles in sets],
            _sets_to_list_array(samples),
        )

    return map_text_batches(
        summarize_batch, "high long, low long, size long, screened array<long>", text
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of ``size`` must share with a match."""
    denominator = threshold.denominator
    return F.expr(
        f"(size * {threshold.numerator} + {denominator - 1}) div {denominator}"
    )


def _distinct_sets(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate sets, adding a ``node`` id, ``copies``, ``first`` document and ``may_match`` flag."""
    first_doc = F.min(F.struct(F.isnull("id").alias("unnamed"), *DOCUMENT_KEY)).alias(
        "first"
    )
    non_empty_df = summaries.filter(F.col("size") > 0)
    sets = non_empty_df.groupBy(*_SET_KEY).agg(
        F.min("size").alias("size"), F.count("*").alias("copies"), first_doc
    )
    by_shingle = non_empty_df.select(
        *_SET_KEY, F.explode("screened").alias("shingle")
    ).groupBy("shingle")
    hash_bounds = by_shingle.agg(
        *(F.min(name).alias(name) for name in _SET_KEY), F.max("high").alias("top")
    )
    unshared_counts = (
        hash_bounds.filter("high = top")
        .groupBy(*_SET_KEY)
        .agg(F.count("*").alias("unshared"))
    )
    may_match = F.col("size") - F.coalesce("unshared", F.lit(0)) >= _min_overlap(
        threshold
    )
    return sets.join(unshared_counts, _SET_KEY, "left").withColumns(
        {"may_match": may_match, "node": F.monotonically_increasing_id()}
    )


def _ordered_sets(
    node_shingles: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return each set's shared ``shingles`` and ``counts``, rarest first, the length of the ``prefix``
    in which a match must start, and ``home``, the lowest node containing any prefix shingle.
    """
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.count("*").alias("weight"), F.min("node").alias("holder")
    )
    shared_shingles = salted_join(
        node_shingles,
        shingle_stats.filter("weight > 1"),
        ["shingle"],
        ["node"],
        scratch,
    )
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("weight", "shingle", "holder"))
    )
    shingle_lists = (
        shared_shingles.repartition("node")
        .groupBy("node")
        .agg(sorted_shingles.alias("members"))
    )
    prefix_length = (F.size("members") - _min_overlap(threshold) + 1).cast("int")
    return (
        shingle_lists.join(sets, "node")
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            "copies",
            F.col("members.shingle").alias("shingles"),
            F.col("members.weight").alias("counts"),
            prefix_length.alias("prefix"),
            F.array_min(F.slice("members.holder", 1, prefix_length)).alias("home"),
        )
    )


def _assign_clusters(
    forests: DataFrame, sets: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return each linked node's ``links`` count and ``keeper``, its component's first document."""
    node_stats = forests.groupBy("node").agg(
        F.min("root").alias("root"),
        F.collect_set("root").alias("roots"),
        F.sum("links").alias("links"),
    )
    linked_nodes = scratch.staged(node_stats.join(sets.select("node", "first"), "node"))
    components = connected_components(
        linked_nodes.select("root", F.explode("roots")), scratch
    )
    trees = scratch.staged(
        linked_nodes.groupBy("root")
        .agg(F.min("first").alias("first"), F.count("*").alias("nodes"))
        .join(components.toDF("root", "component"), "root", "left")
        .withColumn("component", F.coalesce("component", "root"))
    )
    representatives = trees.groupBy("component").agg(
        F.min("first").alias("keeper"), F.count("*").alias("weight")
    )
    tree_representatives = salted_join(
        trees, representatives, ["component"], ["root"], scratch
    ).select("root", "keeper", F.col("nodes").alias("weight"))
    clusters = salted_join(
        linked_nodes, tree_representatives, ["root"], ["node"], scratch
    )
    return clusters.select("node", "links", "keeper")


def _run_similarity_join(
    documents: DataFrame,
    similarity: float,
    shingle_words: int,
    id_column: str,
    text: str,
    exact_links: bool,
) -> DataFrame:
    """Return each row's key and set ``size``, plus ``keeper`` and ``links`` for linked rows."""
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise InputError(
            "The similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    keyed_df = documents.select(
        *document_key(id_column, text), quoted_col(text).alias("text")
    )

    with ScratchFolder(documents.sparkSession, "jaccard-join") as scratch:
        summarized_df = keyed_df.withColumn(
            "set", _summarize_shingles("text", shingle_words, threshold)
        )
        summaries = scratch.staged(summarized_df.select(*DOCUMENT_KEY, "set.*"))
        sets = scratch.staged(_distinct_sets(summaries, threshold))

        candidate_keys = sets.filter("may_match").select(
            "first.id", "first.text_hash", "node"
        )
        joined_df, struct_name = join_document_attributes(
            keyed_df, with_join_hint(candidate_keys), "id", "text", "inner"
        )
        texts = joined_df.select(f"{struct_name}.node", "text").dropDuplicates(["node"])
        shingles_struct = map_text_batches(
            lambda batch: [_sets_to_list_array(_shingle_sets(batch, shingle_words))],
            "shingles array<long>",
            "text",
        )
        candidates = scratch.staged(
            texts.select("node", shingles_struct["shingles"].alias("shingles"))
        )
        node_shingles = candidates.select(
            "node", F.explode("shingles").alias("shingle")
        )
        ordered_sets = scratch.staged(
            _ordered_sets(node_shingles, sets, threshold, scratch)
        )

        forests = link_forests(ordered_sets, threshold, exact_links, scratch)
        clustered_sets = sets.join(
            _assign_clusters(forests, sets, scratch), "node", "left"
        ).select(
            *_SET_KEY,
            F.coalesce("keeper", "first").alias("keeper"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.col("copies").alias("weight"),
        )
        doc_summaries = summaries.drop("screened")
        result = salted_join(
            doc_summaries,
            clustered_sets.filter("links > 0"),
            _SET_KEY,
            ["id"],
            scratch,
            "left",
        )
        return checkpoint_rows(result.select(*DOCUMENT_KEY, "size", "keeper", "links"))


def similarity_classes(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Words are split on ASCII whitespace, with A to Z lower-cased. A document's set contains its
    distinct shingles of ``shingle_words`` words, or the whole text if shorter. Two rows are linked
    if the Jaccard similarity of their sets is at least ``similarity``. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts the other rows linked directly.

    Null text or text without words has an empty set and no links. Each row is a separate document,
    even if the row or its id is duplicated. ``component_id`` is null only if all ids in the
    component are null. Other columns are ignored.
    """
    return _run_similarity_join(
        documents, similarity, shingle_words, id_column, text, exact_links=True
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("keeper.id", "id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per ``similarity_classes`` component, choosing the smallest id.

    All columns are preserved. Rows without words have no links and are always kept.
    """
    clusters = _run_similarity_join(
        documents, similarity, shingle_words, id_column, text, exact_links=False
    )
    is_representative = F.expr("id <=> keeper.id AND text_hash = keeper.text_hash")
    key_counts = (
        clusters.filter("links > 0")
        .groupBy(*DOCUMENT_KEY, is_representative.alias("stays"))
        .count()
    )
    duplicate_keys = checkpoint_rows(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )

    joined_df, struct_name = join_document_attributes(
        documents, with_join_hint(duplicate_keys), id_column, text
    )
    deduplicated_df = joined_df.filter(F.isnull(struct_name))
    if not duplicate_keys.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.union(
            joined_df.filter(F.col(struct_name)["stays"]).dropDuplicates([struct_name])
        )
    return deduplicated_df.drop(struct_name)
