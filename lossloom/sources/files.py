"""Utilities for directories and small files on any Hadoop file system.

Output is written to a hidden staging path and renamed into place, so an interrupted run never
leaves partial output that looks complete. Like Structured Streaming checkpoints, this requires a
file system with atomic renames and a single writer per path.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_COPY_BUFFER_BYTES = 1 << 20


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def read_first_bytes(spark: SparkSession, pattern: str, num_bytes: int) -> bytes:
    """Read the leading bytes of the first visible, non-empty file at or under a path or glob."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or ())
    if not pending:
        raise FileNotFoundError(f"{pattern} does not exist")
    while pending:
        status = pending.pop()
        if status.getPath().getName().startswith(
            _HIDDEN_PREFIXES
        ) and not status.getPath().equals(hadoop_path):
            continue
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
        elif status.getLen():
            with closing(fs.open(status.getPath())) as stream:
                return bytes(stream.readNBytes(num_bytes))
    return b""


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within one file system. The destination must not exist."""
    require_path_absent(spark, destination)
    fs, target = _resolve_path(spark, destination)
    fs.mkdirs(target.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target):
        raise OSError(f"Could not rename {source} to {destination}")


def concatenate_files(
    spark: SparkSession, header: bytes, folder: str, file_name: str
) -> None:
    """Concatenate ``header`` and a directory's visible files into a new file in that directory.

    Uses native concat, which relinks blocks, on file systems that support it, such as HDFS.
    Otherwise falls back to a streaming copy.
    """
    fs, target = _resolve_path(spark, f"{folder}/{file_name}")
    hadoop = spark._jvm.org.apache.hadoop
    part_names = ["_head", *list_visible_names(spark, folder)]
    parts = [_resolve_path(spark, f"{folder}/{part}")[1] for part in part_names]
    with closing(fs.create(parts[0], False)) as stream:
        stream.write(header)
    parts = [part for part in parts if fs.getFileStatus(part).getLen()]
    if fs.hasPathCapability(target, "fs.capability.paths.concat"):
        sources = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts))
        sources[:] = parts
        fs.create(target, False).close()
        fs.concat(target, sources)
        return
    with closing(fs.create(target, False)) as output_stream:
        for part in parts:
            with closing(fs.open(part)) as stream:
                hadoop.io.IOUtils.copyBytes(stream, output_stream, _COPY_BUFFER_BYTES)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists already; choose another path or allow overwriting"
        )


@contextmanager
def publishing(
    spark: SparkSession, path: str, overwrite: bool = False
) -> Iterator[str]:
    """Yield a unique hidden staging path and rename it to ``path`` on success.

    On overwrite, existing content is backed up to a sibling ``_replaced-*`` path, not deleted.
    """
    if not overwrite:
        require_path_absent(spark, path)
    fs, target = _resolve_path(spark, path)
    parent = target.getParent().toString()
    suffix = f"{target.getName()}-{uuid.uuid4().hex}"
    _, staging_path = _resolve_path(spark, f"{parent}/_staging-{suffix}")
    try:
        yield staging_path.toString()
        if overwrite and fs.exists(target):
            rename(spark, path, f"{parent}/_replaced-{suffix}")
        rename(spark, staging_path.toString(), path)
    except Exception:
        fs.delete(staging_path, True)
        raise


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> str:
    """Write a small file atomically and return its fully qualified path."""
    with publishing(spark, path, overwrite) as staging_path:
        fs, hadoop_path = _resolve_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
    return _resolve_path(spark, path)[1].toString()


def write_json(
    spark: SparkSession, path: str, content: object, overwrite: bool = False
) -> None:
    """Write a small JSON document atomically."""
    write_bytes(spark, path, json.dumps(content, indent=1).encode(), overwrite)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
