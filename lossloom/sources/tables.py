"""Batch and streaming I/O for Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossloom.sources.files import publishing

BYTES_PER_TRIGGER = 16 << 30


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``folder``."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, table_name))


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream of size-limited micro-batches."""
    # The file source only accepts a single file when it is given as a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    # By default the source skips files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{name}}}"
    )


def write_table(
    df: DataFrame,
    path: str | None,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a Parquet table atomically. An empty or ``None`` path skips the write."""
    if path:
        with publishing(df.sparkSession, path, overwrite) as staging_path:
            df.write.parquet(staging_path, partitionBy=list(partition_by))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core, ahead of expensive per-row work.

    An input with more partitions than cores is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.select().rdd.getNumPartitions() <= num_cores
        else df
    )


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin a scan's partitioning, even if the core count or config changes between actions."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
