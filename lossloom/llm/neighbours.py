"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Rows are hash-partitioned by id, so duplicate vectors do not cause skew. Each task searches one tree
for one block of queries and emits the top ``k`` rows per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.functions.columns import is_finite, sum_or_zero
from lossloom.llm.arrays import each_list, to_list_array
from lossloom.llm.frames import quoted_col, shuffle_partitions
from lossloom.llm.shipping import ship_library
from lossloom.llm.vantage_tree import KnnSearch, VantageTree
from lossloom.workspace import checkpoint_rows

# Target number of vector components per shard and per query block.
SHARD_VALUES = 1 << 21
_MIN_SHARD_ROWS = 512
_VALUES_PER_TRAVERSAL = 1 << 16
_TREE_SCHEMA = "dimension int, shard long, ids array<long>, vectors array<double>, radii array<double>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    typed = rows.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector).cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return typed.filter(F.isnotnull("id") & is_valid)


def _dealt(vectors: DataFrame, num_partitions: int, name: str) -> DataFrame:
    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated.withColumns(
        {"dimension": F.size("vector"), name: F.pmod(F.xxhash64("id"), num_partitions)}
    )


def _build_tree(rows: pa.Table) -> pa.Table:
    tree = VantageTree.build(rows["id"].to_numpy(), np.stack(each_list(rows["vector"])))
    arrays = {"ids": tree.ids, "vectors": tree.vectors.ravel(), "radii": tree.radii}
    keys = {name: rows[name][:1] for name in ("dimension", "shard")}
    return pa.table(
        keys
        | {name: to_list_array([len(array)], array) for name, array in arrays.items()}
    )


def _search_tree(
    trees: pa.Table, queries: pa.Table, k: int, relaxation: float
) -> pa.Table:
    if not len(trees) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    ids, vectors, radii = (
        each_list(trees[name])[0] for name in ("ids", "vectors", "radii")
    )
    tree = VantageTree(ids, vectors.reshape(len(ids), -1), radii)
    batch_size = max(1, _VALUES_PER_TRAVERSAL // tree.vectors.shape[1])
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids = batch["id"].to_numpy()
        top_k = KnnSearch(tree, query_ids, np.stack(each_list(batch["vector"])), k).run(
            relaxation
        )
        table = pa.table(
            [np.repeat(query_ids, k), top_k.ids.ravel(), top_k.scores.ravel()],
            schema=_RESULT_SCHEMA,
        )
        results.append(table.filter(np.isfinite(top_k.scores.ravel())))
    return pa.concat_tables(results)


def build_index(
    rows: DataFrame, *, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Build an index of the valid vectors, one tree per row. It can be saved as Parquet and reloaded.

    A row is skipped if its id or vector is null, or if the vector is empty, all zeros or has a null
    or non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Other
    columns are ignored.
    """
    ship_library(rows.sparkSession)
    valid_rows = _filter_valid_vectors(rows, id_column, vector)
    num_rows, num_values = valid_rows.agg(
        F.count("*"), sum_or_zero(F.size("vector"))
    ).first()
    parallelism = min(
        shuffle_partitions(rows.sparkSession), num_rows // _MIN_SHARD_ROWS
    )
    num_shards = max(1, parallelism, math.ceil(num_values / SHARD_VALUES))
    grouped = _dealt(valid_rows, num_shards, "shard").groupBy("dimension", "shard")
    return checkpoint_rows(grouped.applyInArrow(_build_tree, _TREE_SCHEMA))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 1.5,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's id and ``score``, the cosine similarity
    in double precision. Ties go to the smaller id. A subtree is pruned unless it could contain a
    row ``relaxation`` times closer than the current k-th neighbour. A value of 1 gives exact search;
    otherwise each result is at most that many times as far as the true neighbour of the same rank.

    Queries are validated and deduplicated as in ``build_index``. A query never matches its own id or
    a vector of another dimension, and gets fewer than ``k`` rows only if there are no more candidates.
    """
    if k < 1 or relaxation < 1:
        raise InputError("k and the relaxation must both be at least 1")
    ship_library(queries.sparkSession)
    valid_queries = _filter_valid_vectors(queries, id_column, vector)
    num_blocks = max(
        1,
        math.ceil(
            valid_queries.agg(sum_or_zero(F.size("vector"))).first()[0] / SHARD_VALUES
        ),
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0

    def replicate_and_group(rows: DataFrame, name: str, max_id: int):
        replicated = rows.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(max_id).cast("long")))
        )
        return replicated.groupBy("dimension", "shard", "block")

    cogrouped = replicate_and_group(index, "block", num_blocks - 1).cogroup(
        replicate_and_group(
            _dealt(valid_queries, num_blocks, "block"), "shard", last_shard
        )
    )
    candidates = cogrouped.applyInArrow(
        lambda trees, query_block: _search_tree(trees, query_block, k, relaxation),
        "query_id long, id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def recall(retrieved: DataFrame, exact: DataFrame, id_column: str = "vec_id") -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    flagged = retrieved.select("query_id", quoted_col(id_column), F.lit(1).alias("hit"))
    joined = exact.join(flagged, ["query_id", id_column], "left")
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0
