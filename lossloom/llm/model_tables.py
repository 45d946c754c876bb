"""Serialise fitted models as small tables of named arrays for Parquet storage, without pickling."""

import io
from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lossloom.errors import InputError
from lossloom.operators.small_tables import create_small_table


def _to_npy_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def arrays_to_table(spark: SparkSession, arrays: Mapping[str, np.ndarray]) -> DataFrame:
    """Serialise each array to a row with its ``name`` and its bytes in NumPy format (``npy``)."""
    rows = [(name, _to_npy_bytes(array)) for name, array in arrays.items()]
    return create_small_table(spark, rows, "name string, npy binary")


def table_to_arrays(table: DataFrame, names: Collection[str]) -> dict[str, np.ndarray]:
    """Deserialise a model table. Raise ``InputError`` unless it holds exactly the named arrays."""
    rows = table.take(len(names) + 1) if table.columns == ["name", "npy"] else []
    if len(rows) != len(names) or {row.name for row in rows} != set(names):
        raise InputError(
            f"This is not a saved model with the arrays {', '.join(names)}"
        )
    return {row.name: np.load(io.BytesIO(row.npy), allow_pickle=False) for row in rows}
