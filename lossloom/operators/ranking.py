"""Running totals, ranking and deduplication that stay parallel on skewed data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossloom.functions.columns import struct_of
from lossloom.operators.joins import with_join_hint
from lossloom.workspace import checkpoint_rows

# A cell takes about 16 bytes in a sort, so each task sorts about 130 MB and avoids spilling.
CELLS_PER_SORT = 8_000_000
HOT_KEY_ROWS = 1000


def add_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each measure.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned,
    and each partition is summed independently and offset by the totals of the preceding
    partitions. ``order_by`` must be unique within each group.

    Use only with few groups, such as one per column: one row per partition and group is broadcast.
    """
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    partitioned_df = checkpoint_rows(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    keys = ["slice", *group_by]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    subtotals_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    offsets_df = subtotals_df.select(
        *keys,
        *(
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    # Hash partitioning on ``slice`` would send several ranges to one task and leave others idle.
    repartitioned_df = partitioned_df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), "slice"
    )
    return (
        repartitioned_df.join(F.broadcast(offsets_df), keys)
        .withColumns(
            {
                f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
                + F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .drop("slice")
    )


def numbered(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
) -> DataFrame:
    """Add a zero-based row number within each group. Supports a few groups of any size."""
    counted_df = add_running_totals(rows, group_by, order_by, {"places": F.lit(1)})
    return counted_df.withColumn(name, F.col("running_places") - 1).drop(
        "running_places", "total_places"
    )


def get_top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based rank in ``place``.

    Spark applies small limits in each task before the shuffle, so no task receives an entire large
    group. Above Spark's threshold, this falls back to ``numbered``, which requires few groups.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        return rows.withColumn("place", row_number).filter(F.col("place") <= limit)
    top_df = numbered(rows, group_by, order_by, "place").filter(F.col("place") < limit)
    return top_df.withColumn("place", (F.col("place") + 1).cast("int"))


def get_latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Partial aggregation means each task shuffles only one row per key. The key is the first column
    of the result, and a subsequent join on it needs no additional shuffle.
    """
    payload = struct_of(name for name in rows.columns if name != key)
    latest = F.max_by(payload, struct_of(order_by)).alias("latest")
    return rows.groupBy(key).agg(latest).select(key, "latest.*")


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition a wide DataFrame with no hot keys so each partition can be sorted in memory.

    Spark sizes partitions by file and shuffle bytes, which greatly underestimate the memory needed
    to sort claims. A subsequent join or aggregation on the key needs no additional shuffle.
    """
    num_partitions = math.ceil(df.count() * len(df.columns) / CELLS_PER_SORT)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), key
    )


def get_latest_per_key_wide(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Apply ``get_latest_per_key`` to a wide table scan, sorting once and in small partitions.

    Hot keys and their latest ``order_by`` values are found from the key and ordering columns alone.
    Only one row per hot key reaches the repartitioning shuffle.
    """
    key_stats_df = df.groupBy(F.col(key).alias("hot_key")).agg(
        F.count("*").alias("key_rows"), F.max(struct_of(order_by)).alias("last_place")
    )
    hot_keys_df = with_join_hint(key_stats_df.filter(F.col("key_rows") > HOT_KEY_ROWS))
    if not hot_keys_df.isEmpty():
        is_hot = F.col(key).eqNullSafe(F.col("hot_key"))
        latest_hot_df = df.join(
            hot_keys_df,
            is_hot & (struct_of(order_by) >= F.col("last_place")),
            "left_semi",
        )
        df = df.join(hot_keys_df, is_hot, "left_anti").unionByName(
            get_latest_per_key(latest_hot_df, key, order_by)
        )
    return get_latest_per_key(repartition_by_key(df, key), key, order_by)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates."""
    return get_latest_per_key_wide(rows, key, [key])
