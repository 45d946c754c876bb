"""Data quality checks for problems in train and test claims that would break or bias training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.functions.columns import name_at, quoted
from lossloom.operators.cells import cells
from lossloom.operators.roles import feature_columns


def require_same_features(train_df: DataFrame, test_df: DataFrame) -> None:
    """Raise ``InputError`` listing each mismatch if the feature columns differ in name or type."""
    train_types = dict(train_df.dtypes)
    test_types = dict(test_df.dtypes)
    mismatches = [
        f"{name} ({train_types.get(name, 'missing')} in train, {test_types.get(name, 'missing')} in test)"
        for name in feature_columns(train_types | test_types)
        if train_types.get(name) != test_types.get(name)
    ]
    if mismatches:
        raise InputError(f"The feature columns differ: {', '.join(mismatches)}")


def find_input_problems(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the count, fraction and lowest id of affected rows per source, column and problem.

    Values can be ``null``, ``nan`` or ``infinite``; ids can be ``repeated`` within a table or
    ``in_both`` tables. Only problems that occur are reported.
    """
    problems_df = (
        _find_value_problems(train_df, "train")
        .unionByName(_find_value_problems(test_df, "test"))
        .unionByName(_find_id_problems(train_df, test_df))
    )
    train_count, test_count = (
        df.agg(F.count("*")).scalar() for df in (train_df, test_df)
    )
    source_count = F.when(F.col("source") == "train", train_count).otherwise(test_count)
    return problems_df.select(
        "source",
        "column_name",
        "problem",
        "row_count",
        (F.col("row_count") / source_count).alias("row_share"),
        "first_id",
    )


def _find_value_problems(claims_df: DataFrame, source: str) -> DataFrame:
    def build_check_expr(name: str, dtype: str) -> str:
        column = quoted(name)
        checks = f"WHEN {column} IS NULL THEN 'null'"
        if dtype in ("float", "double"):
            checks += f" WHEN isnan({column}) THEN 'nan'"
            checks += f" WHEN abs({column}) = double('inf') THEN 'infinite'"
        return f"CASE {checks} END AS {column}"

    def count_problems(unpivoted_df: DataFrame) -> DataFrame:
        return (
            unpivoted_df.filter(F.col("value").isNotNull())
            .groupBy("position", "value")
            .agg(F.count("*").alias("row_count"), F.min("claim").alias("first_id"))
        )

    checked_df = claims_df.selectExpr(
        "id AS claim", *(build_check_expr(*field) for field in claims_df.dtypes)
    )
    return cells(checked_df, claims_df.columns, ["claim"], count_problems).select(
        F.lit(source).alias("source"),
        name_at(claims_df.columns, "position").alias("column_name"),
        F.col("value").alias("problem"),
        "row_count",
        "first_id",
    )


def _find_id_problems(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    ids_df = train_df.selectExpr("id", "true AS is_train").union(
        test_df.selectExpr("id", "false")
    )
    id_counts_df = ids_df.groupBy("id").agg(
        F.count_if("is_train").alias("train"),
        F.count_if(~F.col("is_train")).alias("test"),
    )
    checks_expr = """stack(4,
        'train', 'repeated', train, train > 1,
        'test', 'repeated', test, test > 1,
        'train', 'in_both', train, train > 0 AND test > 0,
        'test', 'in_both', test, train > 0 AND test > 0
    ) AS (source, problem, copies, applies)"""
    return (
        id_counts_df.selectExpr("id", checks_expr)
        .filter("applies")
        .groupBy("source", F.lit("id").alias("column_name"), "problem")
        .agg(F.sum("copies").alias("row_count"), F.min("id").alias("first_id"))
    )
