"""Unpivot wide tables to one row per cell, so that one aggregation covers every column.

Spark disables whole-stage codegen for stages with over 100 columns. Columnar inputs are therefore
read in column groups: each column is still read once, but every branch is compiled from the scan
to the partial aggregate. Hot keys are combined there, before the shuffle.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.functions.columns import array_of, name_at
from lossloom.operators.small_tables import create_column_table

_COLUMNS_PER_GROUP = 30


def melt(df: DataFrame, values: Column, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode an array into rows of ``keep_cols``, a 0-based ``position`` and ``value``."""
    return df.select(*keep_cols, F.posexplode(values).alias("position", "value"))


def map_column_groups(
    columns: Sequence[str], transform: Callable[[Sequence[str]], DataFrame]
) -> DataFrame:
    """Transform each column group and union the results, offsetting ``position`` across groups."""
    if not columns:
        raise InputError("There are no columns to work on")
    size = math.ceil(len(columns) / math.ceil(len(columns) / _COLUMNS_PER_GROUP))
    group_dfs = (
        transform(columns[start : start + size]).withColumn(
            "position", F.col("position") + start
        )
        for start in range(0, len(columns), size)
    )
    return reduce(DataFrame.union, group_dfs)


def cells(
    df: DataFrame,
    columns: Sequence[str],
    keep_cols: Sequence[str] = (),
    aggregate: Callable[[DataFrame], DataFrame] = lambda group_df: group_df,
) -> DataFrame:
    """Melt columns of the same type and apply ``aggregate``, which must preserve ``position``.

    ``df`` is evaluated once per column group, so it should be a plain columnar scan. After
    a join or a parse, pack the columns into an array and use ``melt``.
    """
    return map_column_groups(
        columns, lambda group: aggregate(melt(df, array_of(group), keep_cols))
    )


def count_categories(
    df: DataFrame,
    columns: Sequence[str],
    *extra_aggs: Column,
    by: Sequence[str] = (),
    using: Sequence[str] = (),
) -> DataFrame:
    """Count rows per column and value, including null.

    Returns ``position``, ``feature``, ``category``, the ``by`` columns, ``row_count`` and the
    aggregates in ``extra_aggs``, which may reference the columns in ``using``.
    """

    def count_values(group_df: DataFrame) -> DataFrame:
        grouped = group_df.groupBy("position", F.col("value").alias("category"), *by)
        return grouped.agg(F.count("*").alias("row_count"), *extra_aggs)

    counts = cells(df, columns, [*by, *using], count_values)
    return counts.withColumn("feature", name_at(columns, "position"))


def fill_missing_features(
    summary: DataFrame, columns: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``feature`` names by ``position``. Missing features get a row with zero counts."""
    names_df = create_column_table(summary.sparkSession, columns)
    return names_df.join(summary, "position", "left").fillna(0, list(count_cols))
