"""Exact profiles of continuous columns. Null, NaN and infinity all count as missing."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.functions.columns import finite_sql
from lossloom.functions.metrics import population_variance
from lossloom.operators.cells import fill_missing_features, melt
from lossloom.operators.small_tables import create_small_table


def finite_values_array(columns: Sequence[str]) -> Column:
    """Pack the columns into an array of doubles, with null for each missing value."""
    return F.expr(f"array({', '.join(map(finite_sql, columns))})")


def profile_continuous_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return missing, finite and distinct counts, range, mean and standard deviation per column."""
    summary = (
        melt(df, finite_values_array(columns))
        .groupBy("position")
        .agg(
            F.count_if(F.isnull("value")).alias("missing_rows"),
            F.count("value").alias("finite_rows"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.sqrt(population_variance("value")).alias("std_dev"),
        )
    )
    count_cols = ["missing_rows", "finite_rows", "distinct_values"]
    return fill_missing_features(summary, columns, count_cols).select(
        F.col("feature").alias("column_name"), *summary.columns[1:]
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are finite.

    Each task aggregates a few moments per column pair in one pass, and only those are shuffled.
    """
    exploded_df = df.select(finite_values_array(columns).alias("values")).select(
        "values", F.posexplode_outer("values").alias("position", "a")
    )
    remaining_values = F.slice("values", F.col("position") + 2, len(columns))
    stddev_product = F.sqrt(population_variance("a")) * F.sqrt(population_variance("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), stddev_product)
    summary = (
        exploded_df.select(
            "position", "a", F.posexplode(remaining_values).alias("gap", "b")
        )
        .dropna(subset=["a", "b"])
        .groupBy("position", "gap")
        .agg(F.count("*").alias("row_count"), correlation.alias("correlation"))
    )
    pairs = create_small_table(
        df.sparkSession,
        (
            (i, j - i - 1, a, b)
            for (i, a), (j, b) in combinations(enumerate(columns), 2)
        ),
        "position int, gap int, column_a string, column_b string",
    )
    # Floating-point error can push a perfect correlation just outside [-1, 1].
    clamped = F.when(F.abs("correlation") > 1, F.signum("correlation"))
    return pairs.join(summary, ["position", "gap"], "left").select(
        "column_a",
        "column_b",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce(clamped, "correlation").alias("correlation"),
    )
