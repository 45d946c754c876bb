"""Set similarity join that matches each group with prefix trees and returns union-find forests.

Matching sets share at least one prefix shingle. Each prefix shingle maps to a group, and shingles
of near-duplicates tend to map to the same one, so a set is replicated to few groups. Large groups
are joined one block pair at a time, so task memory is bounded and matching pairs are never emitted.

A large cluster of near-duplicates would still have quadratic cost, so its members are first compared
with a representative pivot. Those similar enough form a *core* and skip pairwise comparison.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.llm.frames import salted_join
from lossloom.llm.prefix_tree import OrderedSets, PrefixTree, to_bitsets
from lossloom.operators.small_tables import create_small_table
from lossloom.workspace import ScratchFolder

# Target number of shingles per block. Each set counts as at least _SET_COST shingles.
BLOCK_SHINGLES = 1 << 18
_SET_COST = 256
# Groups that would fit in a few blocks are split further to increase parallelism.
_FINE_BLOCK_SETS, _FINE_BLOCKS = 128, 16
# Minimum number of sets sharing a ``home`` key before core detection runs.
CROWD_SETS = 256

_FOREST_SCHEMA = "node long, root long, links long"


def _find_cluster_cores(
    sets_df: DataFrame, min_similarity: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return a forest of the sets that meet ``min_similarity`` with a hot ``home`` key's pivot."""
    total_frequency = F.aggregate("counts", F.lit(0.0), lambda acc, count: acc + count)
    pivot_node = F.max_by("node", total_frequency / F.col("size")).alias("node")
    home_stats = sets_df.groupBy("home").agg(F.count("*").alias("weight"), pivot_node)
    large_clusters = scratch.staged(
        home_stats.filter(F.col("weight") >= CROWD_SETS).drop("home")
    )
    if large_clusters.isEmpty():
        return create_small_table(sets_df.sparkSession, [], _FOREST_SCHEMA)

    pivots = sets_df.join(large_clusters, "node").select(
        "home", "weight", F.struct("node", "size", "shingles").alias("pivot")
    )
    overlap = F.size(F.array_intersect("shingles", "pivot.shingles")).cast("long")
    union_size = F.col("size") + F.col("pivot.size") - overlap
    is_similar = (
        overlap * min_similarity.denominator >= union_size * min_similarity.numerator
    )
    members = scratch.staged(
        salted_join(sets_df, pivots, ["home"], ["node"], scratch)
        .filter(is_similar | (F.col("node") == F.col("pivot.node")))
        .select("home", "node", "copies")
    )
    core_stats = members.groupBy("home").agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("weight"),
    )
    joined = salted_join(
        members, core_stats.filter("weight > 1"), ["home"], ["node"], scratch
    )
    return joined.selectExpr("node", "root", "rows - copies AS links")


def _assign_groups(sets_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each node's ``groups``: the minimum ``home`` of each of its shared prefix shingles."""
    prefixes = sets_df.select(
        "node",
        "home",
        F.explode(F.slice("shingles", 1, F.col("prefix"))).alias("shingle"),
    )
    shingle_groups = prefixes.groupBy("shingle").agg(
        F.min("home").alias("group"), F.count("*").alias("weight")
    )
    assignments = salted_join(
        prefixes, shingle_groups.filter("weight > 1"), ["shingle"], ["node"], scratch
    )
    return assignments.groupBy("node").agg(F.collect_set("group").alias("groups"))


def _block_count(num_sets: Column, cost: Column) -> Column:
    min_blocks = F.least(F.ceil(num_sets / _FINE_BLOCK_SETS), F.lit(_FINE_BLOCKS))
    return F.greatest(F.ceil(cost / BLOCK_SHINGLES), min_blocks)


def _tiles(placed: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Hash-partition each group into blocks and replicate each set to its block pairs (tiles).

    The group's largest core gets dedicated blocks, numbered last and never paired with each other.
    """
    cost = F.sum(F.greatest(F.size("shingles"), F.lit(_SET_COST))).alias("cost")
    core_stats = placed.groupBy("group", "core").agg(F.count("*").alias("sets"), cost)
    largest_core = F.max(F.when(F.isnotnull("core"), F.struct("sets", "cost", "core")))
    core_sets, core_cost = (
        F.coalesce(largest_core[name], F.lit(0)) for name in ("sets", "cost")
    )
    layouts = core_stats.groupBy("group").agg(
        F.sum("sets").alias("weight"),
        largest_core["core"].alias("main_core"),
        _block_count(core_sets, core_cost).alias("core_blocks"),
        _block_count(F.sum("sets") - core_sets, F.sum("cost") - core_cost).alias(
            "blocks"
        ),
    )

    in_core = F.col("core") == F.col("main_core")
    row_hash = F.xxhash64("node", "group")
    core_block = F.when(in_core, F.col("blocks") + F.pmod(row_hash, "core_blocks"))
    num_partners = F.col("blocks") + F.when(in_core, 0).otherwise(F.col("core_blocks"))
    replicated = salted_join(placed, layouts, ["group"], ["node"], scratch).select(
        "*",
        core_block.otherwise(F.pmod(row_hash, "blocks")).alias("block"),
        F.explode(
            F.when(num_partners > 0, F.sequence(F.lit(0), num_partners - 1))
        ).alias("partner"),
    )
    return replicated.select(
        *("group", "block", "node", "size", "copies", "shingles", "counts"),
        F.coalesce("core", "node").alias("core"),
        F.least("block", "partner").alias("tree_block"),
        F.greatest("block", "partner").alias("probe_block"),
        F.filter("groups", lambda group_id: group_id < F.col("group")).alias(
            "earlier_groups"
        ),
    )


def _to_ranks(lists: pa.ChunkedArray, order: pa.Array) -> list[np.ndarray]:
    """Map each list's values to their indices in ``order``, dropping values not found there."""
    indices = pc.index_in(pc.list_flatten(lists), order).fill_null(-1).to_numpy()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    return [ranks[ranks >= 0] for ranks in np.split(indices, ends)[:-1]]


def _tile_links(
    tile: pa.Table, build_rows: np.ndarray, probe_rows: np.ndarray, threshold: Fraction
):
    """Yield each build-side row index with the indices of its matching probe-side rows."""
    if not len(build_rows) or not len(probe_rows):
        return
    build_table = tile.take(build_rows)
    shingles, first_indices = np.unique(
        pc.list_flatten(build_table["shingles"]).to_numpy(), return_index=True
    )
    counts = pc.list_flatten(build_table["counts"]).to_numpy()[first_indices]
    ranks = _to_ranks(
        tile["shingles"], pa.array(shingles[np.argsort(counts, kind="stable")])
    )
    sizes = tile["size"].to_numpy()

    tree = PrefixTree(
        OrderedSets([ranks[row] for row in build_rows], sizes[build_rows]),
        len(shingles),
    )
    probes = OrderedSets([ranks[row] for row in probe_rows], sizes[probe_rows])
    for build_index, probe_indices in tree.matches(probes, threshold):
        yield build_rows[build_index], probe_rows[probe_indices]


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked node's ``root`` (lowest connected node) and ``links`` within this tile."""
    columns = ("node", "copies", "block", "core")
    nodes, copies, blocks, cores = (tile[name].to_numpy() for name in columns)
    tree_block = tile["tree_block"][0].as_py()
    probe_block = tile["probe_block"][0].as_py()
    join_sides = np.flatnonzero(blocks == tree_block), np.flatnonzero(
        blocks == probe_block
    )
    earlier_groups = pc.unique(pc.list_flatten(tile["earlier_groups"]))
    group_bitsets = to_bitsets(
        _to_ranks(tile["earlier_groups"], earlier_groups), len(earlier_groups)
    )

    roots = nodes.copy()
    links = np.zeros(len(nodes), np.int64)
    for row, matches in _tile_links(tile, *join_sides, threshold):
        # Count each pair once: in its core, or else in its first shared group, in one direction.
        matches = matches[
            (cores[matches] != cores[row])
            & ~(group_bitsets[matches] & group_bitsets[row]).any(1)
        ]
        if tree_block == probe_block:
            matches = matches[matches < row]
        links[matches] += copies[row]
        links[row] += copies[matches].sum()
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)


def link_forests(
    sets_df: DataFrame, threshold: Fraction, exact_links: bool, scratch: ScratchFolder
) -> DataFrame:
    """Return ``(node, root, links)`` rows with the similarity graph's connected components.

    With ``exact_links``, a node's ``links`` sum to the number of documents it matches. The core
    radius is then halved: Jaccard distance is a metric, so every pair of core members matches.
    """
    cores = _find_cluster_cores(
        sets_df, (1 + threshold) / 2 if exact_links else threshold, scratch
    )
    members = cores.selectExpr("node", "root AS core")
    assignments = _assign_groups(sets_df, scratch).join(members, "node", "left")
    placed = scratch.staged(sets_df.join(assignments, "node")).withColumn(
        "group", F.explode("groups")
    )
    tiles = _tiles(placed, scratch).groupBy("group", "tree_block", "probe_block")
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, threshold), _FOREST_SCHEMA
    ).union(cores)
