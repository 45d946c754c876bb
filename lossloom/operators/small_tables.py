"""Small tables whose size depends on the schema or a model, never on data volume."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows, such as column names or model scores, in the plan as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_column_table(spark: SparkSession, columns: Iterable[str]) -> DataFrame:
    """Return one row per column, with its zero-based ``position`` and its name as ``feature``."""
    return create_small_table(spark, enumerate(columns), "position int, feature string")
