"""Exact profiles of categorical columns.

Profiles are derived from row counts per column and value. Values are compared exactly, and the
empty string counts as a value.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossloom.functions.columns import array_of, quoted, sum_or_zero
from lossloom.functions.metrics import population_variance
from lossloom.operators.cells import count_categories, fill_missing_features, melt
from lossloom.operators.ranking import get_top_n_per_group
from lossloom.operators.roles import categorical_columns, encoded_name, is_categorical
from lossloom.operators.small_tables import create_small_table
from lossloom.schema import TREE_BINS, WIDE_CATEGORICAL


def cardinality_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's 1-based position (``cat_index``) and distinct count (``cat_num``).

    Results are sorted by ascending cardinality. ``df`` is evaluated once, so it can come directly
    from parsed text.
    """
    distinct_counts = (
        melt(df, array_of(columns))
        .groupBy("position")
        .agg(F.count_distinct("value").alias("cat_num"))
    )
    return (
        fill_missing_features(distinct_counts, columns, ["cat_num"])
        .select("feature", (F.col("position") + 1).alias("cat_index"), "cat_num")
        .orderBy("cat_num", "cat_index")
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct, null and singleton counts, mode and cardinality rank."""
    not_null = F.col("category").isNotNull()
    mode = F.min(
        F.when(not_null, F.struct((-F.col("row_count")).alias("negated"), "category"))
    )
    summary = (
        count_categories(df, columns)
        .groupBy("position")
        .agg(
            F.count("category").alias("cat_num"),
            F.sum(F.when(~not_null, F.col("row_count"))).alias("null_rows"),
            F.count_if(not_null & (F.col("row_count") == 1)).alias("single_values"),
            mode["category"].alias("top_category"),
            (-mode["negated"]).alias("top_rows"),
        )
    )
    cardinality_window = Window.orderBy(F.desc("cat_num"), "position")
    count_cols = ["cat_num", "null_rows", "single_values", "top_rows"]
    return fill_missing_features(summary, columns, count_cols).select(
        "feature",
        (F.col("position") + 1).alias("cat_index"),
        *summary.columns[1:],
        F.row_number().over(cardinality_window).alias("width_rank"),
    )


def mixed_type_profile(df: DataFrame, max_bins: int = TREE_BINS) -> DataFrame:
    """Count distinct values and nulls in columns of any type, and check each against ``max_bins``.

    Columns are grouped by type so that values are compared natively: casting to string would merge
    timestamps around a DST transition and split 0.0 from -0.0. Each task reads one column and holds
    only that column's values, so ``df`` should be a plain columnar scan.
    """
    dfs_by_type = {}
    for position, field in enumerate(df.schema):
        column_df = df.selectExpr(
            f"{position} AS position", f"{quoted(field.name)} AS value"
        )
        dfs_by_type.setdefault(field.dataType, []).append(column_df)
    counts = (
        reduce(DataFrame.union, column_dfs)
        .groupBy("position", "value")
        .count()
        .select("position", F.isnull("value").alias("is_null"), "count")
        for column_dfs in dfs_by_type.values()
    )
    summary = (
        reduce(DataFrame.union, counts)
        .groupBy("position")
        .agg(
            F.count_if(~F.col("is_null")).alias("distinct_values"),
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("null_rows"),
            F.count("*").alias("categories"),
        )
    )
    return fill_missing_features(summary, df.columns, summary.columns[1:]).select(
        F.col("feature").alias("column_name"),
        (F.col("position") + 1).alias("column_position"),
        "distinct_values",
        "null_rows",
        (F.col("categories") <= max_bins).alias("fits_bins"),
    )


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and relative frequency per column and value, including null."""
    total_rows = df.agg(F.count("*")).scalar()
    return count_categories(df, columns).select(
        "feature",
        "category",
        "row_count",
        (F.col("row_count") / total_rows).alias("row_share"),
    )


def get_top_values(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return each column's most frequent values and their cumulative share of non-null rows."""
    counts = count_categories(df, columns).filter(F.col("category").isNotNull())
    non_null_counts = counts.groupBy("position").agg(
        F.sum("row_count").alias("filled_rows")
    )
    top_values = get_top_n_per_group(
        counts, ["position"], [F.desc("row_count"), "category"], limit
    )
    running_total = F.sum("row_count").over(
        Window.partitionBy("position").orderBy("place")
    )
    return top_values.join(non_null_counts, "position").select(
        "feature",
        "place",
        "category",
        "row_count",
        (running_total / F.col("filled_rows")).alias("covered_share"),
    )


def build_column_plan(
    combined_df: DataFrame, columns: Sequence[str], max_categories: int = TREE_BINS
) -> DataFrame:
    """Return each column's role, encoded name and position in the feature vector.

    A categorical column is dropped if its cardinality, including null, exceeds ``max_categories``.
    """

    def classify_column(name: str) -> tuple[str, str]:
        if name == "id":
            return "id", "id"
        if name == "loss":
            return "label", "label"
        return "categorical" if is_categorical(name) else "continuous", encoded_name(
            name
        )

    roles_df = create_small_table(
        combined_df.sparkSession,
        (
            (position, name, *classify_column(name))
            for position, name in enumerate(columns)
        ),
        "position int, column_name string, role string, output_name string",
    )
    cardinalities = (
        count_categories(combined_df, categorical_columns(columns))
        .groupBy(F.col("feature").alias("column_name"))
        .agg(F.count("*").alias("width"))
    )
    num_categories = F.when(
        F.col("role") == "categorical", F.coalesce("width", F.lit(0))
    )
    is_dropped = F.coalesce(num_categories > max_categories, F.lit(False))
    in_vector = F.col("role").isin("categorical", "continuous") & ~is_dropped
    vector_position = F.count_if(in_vector).over(Window.orderBy("position")) - 1
    return roles_df.join(cardinalities, "column_name", "left").select(
        "column_name",
        F.when(is_dropped, "dropped").otherwise(F.col("role")).alias("role"),
        F.when(~is_dropped, F.col("output_name")).alias("output_name"),
        num_categories.alias("categories"),
        F.when(in_vector, vector_position).cast("int").alias("vector_position"),
    )


def check_bin_limits(
    df: DataFrame,
    columns: Sequence[str],
    bin_limits: Sequence[int],
    dropped_cols: Collection[str] = WIDE_CATEGORICAL,
) -> DataFrame:
    """Check each column's cardinality against each bin limit and count the overflow rows."""
    counts = count_categories(df, columns).select("position", "row_count")
    totals = counts.groupBy("position").agg(
        F.count("*").alias("categories"), F.sum("row_count").alias("all_rows")
    )
    limits = F.explode(F.lit(list(bin_limits))).alias("bins")
    coverage_df = (
        get_top_n_per_group(
            counts, ["position"], [F.desc("row_count")], max(bin_limits)
        )
        .select("*", limits)
        .filter(F.col("place") <= F.col("bins"))
        .groupBy("position", "bins")
        .agg(F.sum("row_count").alias("covered_rows"))
    )
    within_limit = F.col("categories") <= F.col("bins")
    return (
        fill_missing_features(totals, columns, ["categories", "all_rows"])
        .select("*", limits)
        .join(coverage_df, ["position", "bins"], "left")
        .select(
            "feature",
            "bins",
            "categories",
            within_limit.alias("fits"),
            (F.col("all_rows") - F.coalesce("covered_rows", F.lit(0))).alias(
                "overflow_rows"
            ),
            (~within_limit & ~F.col("feature").isin(list(dropped_cols))).alias(
                "blocks_training"
            ),
        )
    )


def compare_category_distributions(
    combined_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's category overlap and frequencies between train and test.

    ``share_distance`` is the total variation distance, with null as a separate category.
    """
    flagged_df = combined_df.withColumn("is_test", F.col("source") == "test")
    source_aggs = F.count_if(~F.col("is_test")).alias("train"), F.count_if(
        "is_test"
    ).alias("test")
    train_total, test_total = flagged_df.agg(*source_aggs).first()
    train = F.col("train")
    test = F.col("test")
    not_null = F.col("category").isNotNull()
    share_diff = F.try_divide(train, F.lit(train_total)) - F.try_divide(
        test, F.lit(test_total)
    )
    counts = count_categories(flagged_df, columns, *source_aggs, using=["is_test"])
    summary = counts.groupBy("position").agg(
        F.count_if(not_null & (train > 0) & (test > 0)).alias("shared_values"),
        F.count_if(not_null & (test == 0)).alias("train_only_values"),
        F.count_if(not_null & (train == 0)).alias("test_only_values"),
        sum_or_zero(F.when(not_null & (train == 0), test)).alias("unseen_test_rows"),
        (F.sum(F.abs(share_diff)) / 2).alias("share_distance"),
    )
    return fill_missing_features(summary, columns, summary.columns[1:-1]).drop(
        "position"
    )


def summarize_loss_by_category(
    labelled_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the mean, standard deviation and maximum of the loss per column and value.

    ``loss_ratio`` is the category's mean loss divided by the overall mean.
    """
    overall_mean = labelled_df.agg(F.avg("loss")).scalar()
    return count_categories(
        labelled_df,
        columns,
        F.avg("loss").alias("mean_loss"),
        F.sqrt(population_variance("loss")).alias("std_loss"),
        F.max("loss").alias("max_loss"),
        using=["loss"],
    ).select(
        "feature",
        "category",
        "row_count",
        "mean_loss",
        "std_loss",
        "max_loss",
        F.try_divide("mean_loss", overall_mean).alias("loss_ratio"),
    )
