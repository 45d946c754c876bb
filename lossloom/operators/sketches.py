"""Distinct counts from HyperLogLog sketches, for tables too large to profile exactly.

Each task keeps one fixed-size sketch per column, so the shuffle does not grow with the number
of distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossloom.functions.columns import name_at, quoted
from lossloom.operators.cells import map_column_groups

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_column_sketches(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``position``, ``feature``, ``filled_rows`` and ``sketch`` per group and column."""

    def build_sketches(column_group: Sequence[str]) -> DataFrame:
        names = [quoted(name) for name in column_group]
        # Hash the values first because HLL sketches ignore empty strings.
        hash_exprs = (
            f"if({name} IS NULL, null, xxhash64({name})) AS {name}" for name in names
        )
        summary_exprs = (
            f"struct(count({name}) AS filled_rows, hll_sketch_agg({name}, {SKETCH_BITS}) AS sketch)"
            for name in names
        )
        return (
            df.selectExpr(*group_by, *hash_exprs)
            .groupBy(*group_by)
            .agg(F.expr(f"array({', '.join(summary_exprs)})").alias("summaries"))
            .select(*group_by, F.posexplode("summaries").alias("position", "summary"))
        )

    feature = name_at(columns, "position").alias("feature")
    return map_column_groups(columns, build_sketches).select(
        *group_by, "position", feature, "summary.*"
    )


def _estimate_distinct_count(sketch: str | Column) -> Column:
    """Estimate the distinct count independently of insertion order.

    The estimate of an unmerged sketch depends on insertion order, so it is first unioned with itself.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's one-based index, non-null count and approximate distinct count."""
    return build_column_sketches(df, columns).select(
        "feature",
        (F.col("position") + 1).alias("cat_index"),
        "filled_rows",
        _estimate_distinct_count("sketch").alias("cat_num_estimate"),
    )


def estimate_running_cardinality(weekly_sketches_df: DataFrame) -> DataFrame:
    """Estimate each column's weekly and cumulative distinct counts from weekly sketches alone."""
    running_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("feature").orderBy("week_start")
    )
    return weekly_sketches_df.select(
        "week_start",
        "feature",
        "messages",
        _estimate_distinct_count("sketch").alias("week_estimate"),
        _estimate_distinct_count(running_sketch).alias("running_estimate"),
    )
