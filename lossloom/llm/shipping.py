"""Distribute the library to executors so that it only needs to be installed on the driver."""

import io
import uuid
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from lossloom.sources.files import write_bytes
from lossloom.workspace import get_shared_folder

_PACKAGE_NAME = __name__.partition(".")[0]
_ARCHIVE_NAME = f"{_PACKAGE_NAME}-code"


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> None:
    """Zip this package and add it to the Python workers' path, unless it was already added."""
    sc = spark.sparkContext
    if any(_ARCHIVE_NAME in path for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files(_PACKAGE_NAME), _PACKAGE_NAME)
    path = f"{get_shared_folder(spark)}/{_ARCHIVE_NAME}-{uuid.uuid4().hex}.zip"
    sc.addPyFile(write_bytes(spark, path, buffer.getvalue()))
