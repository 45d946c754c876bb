"""Shared storage for intermediate results that must survive executor loss.

On a cluster, ``spark.checkpoint.dir`` sets the location. Only a local session may leave it unset,
in which case a temporary directory is used.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lossloom.errors import InputError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHARED_FOLDER_KEY = "lossloom.shared.folder"
_JOB_FOLDER_KEY = "lossloom.job.folder"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, making it the checkpoint directory if unset."""
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or spark.conf.get(
        _SHARED_FOLDER_KEY, None
    )
    if not folder:
        if not context.getCheckpointDir() and not _LOCAL_MASTER.fullmatch(
            context.master
        ):
            raise InputError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = context.getCheckpointDir() or tempfile.mkdtemp(prefix="lossloom-")
        spark.conf.set(_SHARED_FOLDER_KEY, folder)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current job directory, or else the shared directory."""
    parent = spark.conf.get(_JOB_FOLDER_KEY, None) or get_shared_folder(spark)
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, preserving its partitions."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the DataFrame as Parquet so downstream reads benefit from column pruning."""
    return _materialize_parquet(df, new_folder(df.sparkSession, prefix))


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class ScratchFolder:
    """A temporary directory for intermediate tables, deleted when its ``with`` block exits.

    Job results must be persisted elsewhere before then. It is located in the shared directory by
    default. Pass ``parent`` to use a hidden subdirectory for output committed there by rename.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self._spark = spark
        hidden_path = f"{parent}/_{prefix}-{uuid.uuid4().hex}"
        self._folder = hidden_path if parent else new_folder(spark, prefix)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def staged(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet until the block exits.

        Its shuffle files are deleted immediately, so they do not accumulate over a long job.
        """
        with dropping_shuffles(self._spark):
            return _materialize_parquet(df, self.new_path())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )


@contextmanager
def job_folder(spark: SparkSession) -> Iterator[None]:
    """Write the block's staged tables and checkpoints to one directory and delete it on exit.

    This affects the whole session, so it is intended for applications that run one job at a time
    and write that job's results inside the block.
    """
    shared_folder = get_shared_folder(spark)
    with ScratchFolder(spark, "job") as scratch:
        folder = scratch.new_path()
        spark.conf.set(_JOB_FOLDER_KEY, folder)
        spark.sparkContext.setCheckpointDir(folder)
        try:
            yield
        finally:
            spark.conf.unset(_JOB_FOLDER_KEY)
            spark.sparkContext.setCheckpointDir(shared_folder)
