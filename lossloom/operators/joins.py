"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.functions.columns import sum_or_zero
from lossloom.workspace import checkpoint_rows

BROADCAST_BYTES = 32 << 20
BLOCK_ROWS = 2000
_BYTES_PER_FIELD = 16


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on the in-memory size of a row.

    Supports numeric, timestamp, string, binary and numeric array columns.
    """
    string_sizes = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        F.array_size(name) * 8 for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    sizes = (F.coalesce(size, F.lit(0)) for size in string_sizes + array_sizes)
    return sum(sizes, F.lit(_BYTES_PER_FIELD * len(df.columns)))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits in ``BROADCAST_BYTES``, otherwise a sort-merge join.

    Apply this to the narrow side of a join. Without a hint, Spark relies on file sizes. Claims are
    about 50 times larger in memory than in Parquet, so Spark could broadcast them by mistake.
    """
    checkpointed_df = checkpoint_rows(df)
    can_broadcast = (
        checkpointed_df.agg(sum_or_zero(_estimate_row_bytes(checkpointed_df))).first()[
            0
        ]
        <= BROADCAST_BYTES
    )
    return checkpointed_df.hint("broadcast" if can_broadcast else "merge")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Perform a null-safe inner join with a lookup table of any size that has one row per key.

    The lookup's ``weight`` column holds each key's row count in ``rows`` and is dropped from the
    result. A lookup that fits in ``BROADCAST_BYTES`` is broadcast in full. Otherwise, an entry is
    broadcast if its fraction of the rows is at least its fraction of that budget, which keeps the
    total broadcast size within the budget. Only rows with the remaining, cold keys are shuffled.
    """
    aliases = {name: f"lookup_{name}" for name in keys} | {weight: "entry_weight"}
    entries_df = checkpoint_rows(
        lookup_df.withColumn(
            "entry_bytes", _estimate_row_bytes(lookup_df)
        ).withColumnsRenamed(aliases)
    )
    total_bytes, total_weight = entries_df.agg(
        sum_or_zero("entry_bytes"), sum_or_zero("entry_weight")
    ).first()

    join_condition = [F.col(name).eqNullSafe(F.col(aliases[name])) for name in keys]
    if total_bytes <= BROADCAST_BYTES:
        joined_df = rows.join(F.broadcast(entries_df), join_condition)
    else:
        is_hot = (
            F.col("entry_weight") / total_weight
            >= F.col("entry_bytes") / BROADCAST_BYTES
        )
        hot_df = F.broadcast(entries_df.filter(is_hot))
        cold_df = entries_df.filter(~is_hot)
        cold_joined_df = rows.join(hot_df, join_condition, "left_anti").join(
            cold_df.hint("merge"), join_condition
        )
        joined_df = rows.join(hot_df, join_condition).unionByName(cold_joined_df)
    return joined_df.drop("entry_bytes", *aliases.values())


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames of distinct rows, salting keys that are hot on one or both sides.

    On each side, a key's rows are hashed into blocks of about ``BLOCK_ROWS``, and each pair of left
    and right blocks is joined independently. Only rows with hot keys are replicated.
    """
    tagged_keys_df = left_df.select(*keys, F.lit(True).alias("is_left")).union(
        right_df.select(*keys, F.lit(False))
    )
    key_counts_df = tagged_keys_df.groupBy(*keys).agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    if key_counts_df.filter(
        F.greatest("left_rows", "right_rows") > BLOCK_ROWS
    ).isEmpty():
        return left_df.join(right_df, list(keys))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_counts_df = key_counts_df.select(
            *keys,
            f"{side}_rows",
            F.ceil(F.col(f"{side}_rows") / BLOCK_ROWS).alias("own_blocks"),
            F.ceil(F.col(f"{other_side}_rows") / BLOCK_ROWS).alias("other_blocks"),
        ).filter(F.col("own_blocks") > 0)
        matched_df = lookup_join(df, block_counts_df, keys, f"{side}_rows").filter(
            F.col("other_blocks") > 0
        )
        return matched_df.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), "own_blocks").alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    salt_columns = ["left_block", "right_block"]
    salted_right_df = add_salt(right_df, "right", "left").hint("merge")
    return (
        add_salt(left_df, "left", "right")
        .join(salted_right_df, [*keys, *salt_columns])
        .drop(*salt_columns)
    )
