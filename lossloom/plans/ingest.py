"""Ingestion jobs that profile, load and validate incoming claims before modelling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.operators import csv_lines
from lossloom.operators.category_profiles import cardinality_profile
from lossloom.operators.roles import categorical_columns, require_columns, unlabelled
from lossloom.operators.small_tables import create_small_table
from lossloom.operators.validation import find_input_problems, require_same_features
from lossloom.schema import CLAIM_COLUMNS
from lossloom.sources.files import exists
from lossloom.sources.stored_tables import AppendTable
from lossloom.sources.tables import write_table
from lossloom.workspace import ScratchFolder

INPUT_VIEW = "event"
_LINE_KEY = ["file_name", "line_no", "line_digest"]


def profile_csv_lines(
    lines_df: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS
) -> DataFrame:
    """Print and return the cardinality of each categorical column in the CSV lines.

    All columns are parsed as strings, and the rows are registered as the temporary view ``event``.
    """
    spark = lines_df.sparkSession
    csv_lines.parse_text_rows(lines_df, columns).createOrReplaceTempView(INPUT_VIEW)
    cardinality_df = cardinality_profile(
        spark.table(INPUT_VIEW), categorical_columns(columns)
    )
    profile_df = create_small_table(
        spark, cardinality_df.collect(), cardinality_df.schema.toDDL()
    )
    profile_df.show(len(columns), truncate=False)
    return profile_df


def load_csv_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Load valid lines into the typed table ``<output_dir>/claims`` and return that table.

    Invalid lines go to ``<output_dir>/rejected`` with a rejection reason. Lines are keyed by file
    name, line number and content hash, so loading is idempotent: rerunning a completed or
    interrupted load adds no duplicates, while new content under an existing file name is still
    loaded. ``line_id`` is unique across all loads.
    """
    spark = lines_df.sparkSession
    claims_table, rejected_table = (
        AppendTable(spark, f"{output_dir}/{name}") for name in ("claims", "rejected")
    )
    digest_column = {"line_digest": F.xxhash64("line_text")}
    loaded_dfs = [claims_table.read()] if claims_table.exists() else []
    loaded_dfs += (
        [rejected_table.read().withColumns(digest_column)]
        if rejected_table.exists()
        else []
    )
    new_df = _get_new_lines(lines_df.withColumns(digest_column), loaded_dfs)
    typed_df = csv_lines.parse_typed_lines(
        csv_lines.validate_lines(new_df), ["line_id", *_LINE_KEY]
    )

    with ScratchFolder(spark, "load", parent=output_dir) as scratch:
        staging_path = scratch.new_path()
        typed_df.withColumn("sound", F.isnull("rejection")).write.parquet(
            staging_path, partitionBy="sound"
        )
        staged_df = spark.read.schema(
            typed_df.schema.toDDL() + ", sound boolean"
        ).parquet(staging_path)
        rejected_table.commit(
            staged_df.filter("NOT sound").select(
                "line_id", "file_name", "line_no", "rejection.*"
            )
        )
        if exists(spark, f"{staging_path}/sound=true"):
            claims_table.commit_folder(f"{staging_path}/sound=true")
        else:
            claims_table.commit(typed_df.limit(0))
    return claims_table.read().drop("rejection")


def _get_new_lines(lines_df: DataFrame, loaded_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the lines not yet loaded. If any id collides, offset all past the stored maximum."""
    if not loaded_dfs:
        return lines_df
    existing_df = reduce(
        DataFrame.union, (df.select("line_id", *_LINE_KEY) for df in loaded_dfs)
    )
    new_df = lines_df.join(existing_df, _LINE_KEY, "left_anti")
    if new_df.select("line_id").join(existing_df, "line_id", "left_semi").isEmpty():
        return new_df
    id_offset = (
        existing_df.agg(F.max("line_id")).first()[0]
        + 1
        - lines_df.agg(F.min("line_id")).first()[0]
    )
    return new_df.withColumn("line_id", F.col("line_id") + id_offset)


def validate_inputs(
    train_df: DataFrame,
    test_df: DataFrame,
    quarantine: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Check that both inputs have the same features, and report missing values and duplicate ids.

    Training rows without a finite loss are written to ``quarantine``.
    """
    require_columns(train_df, ["id", "loss"])
    require_columns(test_df, ["id"])
    require_same_features(train_df, test_df)
    write_table(unlabelled(train_df), quarantine, overwrite)
    return find_input_problems(train_df, test_df)
