"""Name-based column roles, and helpers to filter and union the train and test claims."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.functions.columns import is_finite

# The claim id, all aliases of the loss, and metadata columns added by splits, loads and merges.
# Excluding these lets any stored claims table be used for training as is.
NON_FEATURES = frozenset(
    ["id", "loss", "label", "newlabel", "source", "part", "fold"]
    + ["line_id", "file_name", "line_no", "line_digest", "rejection", "action"]
    + ["message_id", "sent_at", "settlement_id", "settled_at", "received_at"]
)


def is_categorical(name: str) -> bool:
    """Return whether the name has the ``cat`` prefix that marks an unordered categorical column."""
    return name.startswith("cat")


def categorical_columns(columns: Iterable[str]) -> list[str]:
    """Return the categorical column names, preserving order."""
    return [name for name in columns if is_categorical(name)]


def feature_columns(
    columns: Iterable[str], excluded: Collection[str] = ()
) -> list[str]:
    """Return the column names usable as model features, preserving order."""
    return [
        name for name in columns if name not in NON_FEATURES and name not in excluded
    ]


def encoded_name(name: str) -> str:
    """Return a feature's column name after encoding."""
    return f"idx_{name}" if is_categorical(name) else name


def require_columns(claims_df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``InputError`` listing all required columns that are missing, if any."""
    present = set(claims_df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(f"The claims lack these columns: {', '.join(missing)}")


def labelled(claims_df: DataFrame) -> DataFrame:
    """Return the rows with a finite loss."""
    return claims_df.filter(is_finite("loss"))


def unlabelled(claims_df: DataFrame) -> DataFrame:
    """Return the rows whose loss is null, NaN or infinite."""
    return claims_df.filter(~is_finite("loss"))


def union_sources(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both DataFrames by column name, adding a ``source`` column of train or test."""
    return train_df.select(F.lit("train").alias("source"), "*").unionByName(
        test_df.select(F.lit("test").alias("source"), "*"), allowMissingColumns=True
    )


def union_claims(
    train_df: DataFrame, test_df: DataFrame, view_name: str | None = None
) -> DataFrame:
    """Union both tables, adding ``source`` and renaming ``loss`` to ``label`` (null for test).

    If ``view_name`` is given, also register the result as a temporary view.
    """
    combined_df = union_sources(train_df.withColumnRenamed("loss", "label"), test_df)
    if view_name:
        combined_df.createOrReplaceTempView(view_name)
    return combined_df
