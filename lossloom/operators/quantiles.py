"""Exact and approximate quantiles, and quantile-based bucketing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossloom.functions.buckets import bucket_index
from lossloom.functions.columns import double_array, finite_or_null, is_finite
from lossloom.operators.ranking import add_running_totals
from lossloom.operators.small_tables import create_small_table
from lossloom.schema import LOSS_BUCKETS

RANK_ERROR = 0.001


def compute_exact_cuts(
    rows: DataFrame, amount: str, buckets: int = LOSS_BUCKETS
) -> DataFrame:
    """Return the distinct values at ranks ``ceil(i * n / buckets)`` of the n finite amounts.

    Ties are counted before sorting and ranks come from integer running totals, so the result is
    exact at any scale. ``first_percent`` to ``last_percent`` is the range of i that share a cut
    point.
    """
    counts_df = (
        rows.filter(is_finite(amount)).groupBy(F.col(amount).alias("cut_value")).count()
    )
    ranked_df = add_running_totals(
        counts_df, [], ["cut_value"], {"rows": F.col("count")}
    )
    cuts_df = ranked_df.selectExpr(
        "cut_value",
        f"int((running_rows - count) * {buckets} div total_rows + 1) AS first_percent",
        f"int(least(running_rows * {buckets} div total_rows, {buckets - 1})) AS last_percent",
        "running_rows - count AS rows_below",
    ).filter("first_percent <= last_percent")
    return cuts_df.select(
        F.row_number().over(Window.orderBy("cut_value")).alias("cut_number"), "*"
    )


def exact_cuts(
    rows: DataFrame, amount: str, buckets: int = LOSS_BUCKETS
) -> tuple[float, ...]:
    """Collect the cut points of ``compute_exact_cuts``, ascending (at most ``buckets - 1``)."""
    cut_rows = compute_exact_cuts(rows, amount, buckets).select("cut_value").collect()
    return tuple(sorted(row.cut_value for row in cut_rows))


def approx_quantiles(
    amount: str, probabilities: Sequence[float], rank_error: float = RANK_ERROR
) -> Column:
    """Return an aggregate that estimates quantiles of the finite amounts within ``rank_error``."""
    # Reserve half of the error budget for merging the per-task sketches.
    return F.percentile_approx(
        finite_or_null(amount), double_array(probabilities), round(2 / rank_error)
    )


def approx_quantiles_by_group(
    rows: DataFrame, group_by: str, amount: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count of finite amounts and one quantile column per named probability.

    Tasks shuffle sketches rather than raw values, so a large group costs no more than any other.
    """
    estimates = approx_quantiles(amount, list(probabilities.values()))
    return rows.groupBy(group_by).agg(
        F.count(finite_or_null(amount)).alias("row_count"),
        *(estimates[i].alias(name) for i, name in enumerate(probabilities)),
    )


def build_approx_quantile_table(
    rows: DataFrame,
    columns: Sequence[str],
    buckets: int,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return the finite value count and estimated quantile for each column and ``point``.

    ``point`` ranges from 1 to ``buckets - 1``.
    """
    probabilities = [point / buckets for point in range(1, buckets)]
    summaries = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(finite_or_null(name)).alias("row_count"),
            approx_quantiles(name, probabilities, rank_error).alias("estimates"),
        )
        for name in columns
    )
    points = F.explode(F.sequence(F.lit(1), F.lit(buckets - 1))).alias("point")
    estimate = F.element_at("estimates", F.col("point")).alias("estimate")
    return (
        rows.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", points)
        .select("feature", "point", "row_count", estimate)
    )


def estimated_cuts(
    rows: DataFrame, amount: str, buckets: int = LOSS_BUCKETS
) -> tuple[float, ...]:
    """Estimate ascending cut points for up to ``buckets`` equal-frequency buckets.

    Takes a single pass over the data and does not sort it.
    """
    quantile_rows = build_approx_quantile_table(rows, [amount], buckets).collect()
    return tuple(
        sorted({row.estimate for row in quantile_rows if row.estimate is not None})
    )


def compute_bucket_means(
    rows: DataFrame, amount: str, cuts: Sequence[float]
) -> tuple[float | None, ...]:
    """Return the mean finite amount of each bucket, or ``None`` for an empty bucket."""
    # Avoid floating-point summation error: a bucket of equal amounts must decode to that amount.
    mean = F.when(F.min(amount) == F.max(amount), F.min(amount)).otherwise(
        F.avg(amount)
    )
    means = dict(
        rows.groupBy(bucket_index(amount, cuts).alias("bucket")).agg(mean).collect()
    )
    return tuple(means.get(bucket) for bucket in range(len(cuts) + 1))


def build_decode_table(
    rows: DataFrame, amount: str, cuts: Sequence[float]
) -> DataFrame:
    """Return each bucket's bounds, row count, mean amount and the MAE of decoding to that mean."""
    means = compute_bucket_means(rows, amount, cuts)
    buckets_df = create_small_table(
        rows.sparkSession,
        zip(range(len(means)), (None, *cuts), (*cuts, None), means),
        "bucket int, lower_cut double, upper_cut double, decoded_loss double",
    )
    absolute_error = F.abs(F.col(amount) - F.get(double_array(means), "bucket"))
    errors_df = (
        rows.select(amount, bucket_index(amount, cuts).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("row_count"), F.avg(absolute_error).alias("decode_mae"))
    )
    return (
        buckets_df.join(errors_df, "bucket", "left")
        .select(
            "bucket",
            "lower_cut",
            "upper_cut",
            "row_count",
            "decoded_loss",
            "decode_mae",
        )
        .fillna(0, ["row_count"])
    )
