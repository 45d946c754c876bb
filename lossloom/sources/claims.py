"""Read claims from a path, detecting the storage format automatically."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossloom.functions.columns import quoted
from lossloom.operators.csv_lines import DECLARED_FORMAT
from lossloom.operators.roles import is_categorical
from lossloom.operators.small_tables import create_small_table
from lossloom.schema import CLAIM_COLUMNS
from lossloom.sources.csv_files import REJECTED_SCHEMA, read_csv_files
from lossloom.sources.files import read_first_bytes, list_visible_names
from lossloom.sources.stored_tables import AppendTable, KeyedTable

_PARQUET_MAGIC = b"PAR1"
# Captures the base path before the first partition directory, if it contains no glob characters.
_TABLE_ROOT = re.compile(r"([^=*?{\[]+)/[^/=]+=")


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """Read claims with ``read_with_rejects``, discarding the rejected lines."""
    return read_with_rejects(spark, path)[0]


def read_with_rejects(
    spark: SparkSession, path: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the claims and the rejected CSV lines, each with its raw text and rejection reason.

    ``path`` is a ``KeyedTable``, an ``AppendTable``, or a file, directory, partitioned directory or
    glob pattern of Parquet or CSV with a header. ``strict`` is passed to ``LineFormat``.
    """
    names = list_visible_names(spark, path)
    empty_rejects = create_small_table(spark, [], REJECTED_SCHEMA)
    if any(name.startswith("snapshot=") for name in names):
        return KeyedTable(spark, path, ["id"]).read(), empty_rejects
    if any(name.startswith("commit=") for name in names):
        return AppendTable(spark, path).read(), empty_rejects
    if read_first_bytes(spark, path, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
        return _read_parquet(spark, path), empty_rejects
    parsed = read_csv_files(spark, path, strict)
    return parsed.claims, parsed.rejected


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, keeping a partition column only if it is a claim column.

    Retained partition columns get their declared type. Any other, such as an ingestion date, is
    dropped because it would be mistaken for a feature.
    """
    root_match = _TABLE_ROOT.match(path)
    options = {"basePath": root_match[1]} if root_match else {}
    file_schema = spark.read.parquet(path, recursiveFileLookup=True).schema
    all_cols = spark.read.options(**options).parquet(path).columns
    partition_cols = [name for name in all_cols if name not in file_schema.names]
    claim_cols = [
        name for name in partition_cols if is_categorical(name) or name in CLAIM_COLUMNS
    ]
    partition_fields = (
        StructType.fromDDL(f"{quoted(name)} {DECLARED_FORMAT.type_of(name)}")[0]
        for name in claim_cols
    )
    schema = StructType([*file_schema, *partition_fields])
    claims = spark.read.options(**options).schema(schema).parquet(path)
    return claims.selectExpr(*map(quoted, schema.names))
