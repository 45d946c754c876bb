"""Feature screening by the loss variance that each feature's best single split explains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.operators.cells import count_categories, fill_missing_features, melt
from lossloom.operators.continuous_profiles import finite_values_array
from lossloom.operators.ranking import add_running_totals


def find_best_single_splits(
    labelled_df: DataFrame, categorical: Sequence[str], continuous: Sequence[str]
) -> DataFrame:
    """Return each feature's row count, best split gain and fraction of loss variance explained.

    The search is exact and has no bin limit. A continuous feature can be split between any two
    adjacent values. The best binary split of categories is found by ordering them by mean loss
    (Fisher, 1958). In both cases, running totals give the statistics for both sides of each split.
    """
    loss_aggs = (
        F.sum("loss").alias("loss_sum"),
        F.var_pop("loss").alias("loss_variance"),
        F.min("loss").alias("min_loss"),
        F.max("loss").alias("max_loss"),
    )
    mean_loss = F.col("loss_sum") / F.col("row_count")
    categorical_stats_df = count_categories(
        labelled_df, categorical, *loss_aggs, using=["loss"]
    )
    continuous_stats_df = (
        melt(labelled_df, finite_values_array(continuous), ["loss"])
        .filter(F.col("value").isNotNull())
        .groupBy((F.col("position") + len(categorical)).alias("position"), "value")
        .agg(F.count("*").alias("row_count"), *loss_aggs)
    )
    value_stats_df = continuous_stats_df.unionByName(
        categorical_stats_df.drop("feature").withColumn("value", mean_loss),
        allowMissingColumns=True,
    )
    candidates_df = add_running_totals(
        value_stats_df,
        ["position"],
        ["value", "category"],
        {"rows": F.col("row_count"), "loss": F.col("loss_sum")},
    )

    total_rows = F.col("total_rows")
    total_loss = F.col("total_loss")
    left_rows = F.col("running_rows")
    left_loss = F.col("running_loss")
    mean_diff = left_loss / left_rows - F.try_divide(
        total_loss - left_loss, total_rows - left_rows
    )
    gain = (
        (left_rows / total_rows)
        * ((total_rows - left_rows) / total_rows)
        * mean_diff**2
    )
    sum_of_squares = F.col("row_count") * (
        F.col("loss_variance") + (mean_loss - total_loss / total_rows) ** 2
    )
    has_variance = F.min("min_loss") < F.max("max_loss")
    best_gain = F.coalesce(F.when(has_variance, F.max(gain)), F.lit(0.0))
    variance = F.when(has_variance, F.sum(sum_of_squares) / F.sum("row_count"))
    summary_df = candidates_df.groupBy("position").agg(
        F.sum("row_count").alias("row_count"),
        best_gain.alias("best_gain"),
        F.try_divide(best_gain, variance).alias("explained_share"),
    )
    features = [*categorical, *continuous]
    return fill_missing_features(summary_df, features, ["row_count", "best_gain"]).drop(
        "position"
    )
