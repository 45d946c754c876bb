"""Regression and bucket classification metrics, overall and per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossloom.functions import metrics
from lossloom.functions.buckets import bucket_index
from lossloom.functions.columns import array_of, is_finite, name_at, sum_or_zero
from lossloom.operators.cells import melt
from lossloom.operators.joins import with_join_hint
from lossloom.schema import GOAL_MAE


def summarize_with_overall(
    group_col: str, aggregate: Callable[[Sequence[str]], DataFrame]
) -> DataFrame:
    """Union a summary by ``group_col`` with an overall summary, distinguished by ``scope``."""
    per_group = aggregate([group_col]).select(F.lit(group_col).alias("scope"), "*")
    overall = aggregate([]).select(F.lit("all").alias("scope"), "*")
    return per_group.unionByName(overall, allowMissingColumns=True)


def regression_summary(
    pairs: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the five regression metrics per group.

    R-squared and explained variance are not symmetric. They are also reported with label and
    prediction swapped, for comparison with reports that used that argument order.
    """
    return pairs.groupBy(*by).agg(
        F.count("*").alias("pair_count"),
        *metrics.regression_metrics(label, prediction),
        metrics.r2(prediction, label).alias("r2_swapped"),
        metrics.explained_variance(prediction, label).alias(
            "explained_variance_swapped"
        ),
    )


def compute_confusion_counts(
    pairs: DataFrame, true_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pair_count`` per group, ``true_bucket`` and ``predicted_bucket``."""
    buckets = F.col(true_col).alias("true_bucket"), F.col(predicted_col).alias(
        "predicted_bucket"
    )
    return pairs.groupBy(*by, *buckets).agg(F.count("*").alias("pair_count"))


def add_confusion_rates(confusion: DataFrame) -> DataFrame:
    """Add row- and column-normalized rates, which are recall and precision on the diagonal."""
    return confusion.withColumns(
        {
            f"share_of_{axis}": F.col("pair_count")
            / F.sum("pair_count").over(Window.partitionBy(f"{axis}_bucket"))
            for axis in ("true", "predicted")
        }
    )


def classification_summary(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and support-weighted F1 from confusion matrix counts."""
    unpivot = F.expr(
        "stack(2, true_bucket, true, predicted_bucket, false) AS (bucket, is_true)"
    )
    count = F.col("pair_count")
    is_true = F.col("is_true")
    is_correct = is_true & (F.col("true_bucket") == F.col("predicted_bucket"))
    per_bucket = (
        confusion.select("*", unpivot)
        .groupBy(*by, "bucket")
        .agg(
            sum_or_zero(F.when(is_true, count)).alias("support"),
            sum_or_zero(F.when(is_correct, count)).alias("correct"),
            F.sum(count).alias("true_and_predicted"),
        )
    )
    f1 = 2 * F.col("correct") / F.col("true_and_predicted")
    return per_bucket.groupBy(*by).agg(
        sum_or_zero("support").alias("pair_count"),
        (F.sum("correct") / F.sum("support")).alias("accuracy"),
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def compute_error_by_category(
    claims: DataFrame, estimates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the error of ``estimate`` against ``loss`` per claim feature and category.

    Both inputs have one row per ``id``, and are joined before the claims are melted. Claims
    without a finite estimate are excluded.
    """
    packed_claims = claims.select("id", array_of(columns).alias("values"))
    finite_estimates = estimates.filter(is_finite("estimate")).select(
        "id", "loss", "estimate"
    )
    pairs = packed_claims.join(with_join_hint(finite_estimates), "id")
    summary = (
        melt(pairs, F.col("values"), ["loss", "estimate"])
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("claim_count"),
            F.avg("loss").alias("mean_loss"),
            F.avg("estimate").alias("mean_estimate"),
            metrics.mae("loss", "estimate").alias("mae"),
            metrics.rmse("loss", "estimate").alias("rmse"),
        )
    )
    return summary.select(
        name_at(columns, "position").alias("feature"),
        F.col("value").alias("category"),
        *summary.columns[2:],
    )


def compute_error_by_bucket(pairs: DataFrame, boundaries: Sequence[float]) -> DataFrame:
    """Compute the error of ``estimate`` per ``loss`` bucket, and its share of the total error."""
    error = F.col("estimate") - F.col("loss")
    per_bucket = pairs.groupBy(bucket_index("loss", boundaries).alias("bucket")).agg(
        F.count("*").alias("pair_count"),
        F.avg("loss").alias("mean_loss"),
        F.avg("estimate").alias("mean_estimate"),
        metrics.mae("loss", "estimate").alias("mae"),
        F.sum(F.abs(error)).alias("absolute_error"),
        F.sum(error * error).alias("squared_error"),
    )
    error_cols = ("absolute_error", "squared_error")
    global_window = Window.partitionBy()
    shares = {
        f"{c}_share": F.try_divide(c, F.sum(c).over(global_window)) for c in error_cols
    }
    return per_bucket.withColumns(shares).drop(*error_cols)


def check_mae_goal(
    predictions: DataFrame,
    settled_claims: DataFrame,
    baseline: float,
    target_mae: float = GOAL_MAE,
) -> DataFrame:
    """Return one row with the model and constant-baseline MAE on settled claims.

    ``goal_met`` is true if the model MAE is at most ``target_mae``.
    """
    pairs = predictions.select(
        "id", "prediction", F.lit(baseline).alias("baseline")
    ).join(settled_claims.select("id", "loss"), "id", "left")
    return pairs.agg(
        F.count("*").alias("scored_claims"),
        F.count("loss").alias("settled_claims"),
        metrics.mae("loss", "prediction").alias("model_mae"),
        metrics.mae("loss", "baseline").alias("baseline_mae"),
    ).withColumn("goal_met", F.col("model_mae") <= target_mae)
