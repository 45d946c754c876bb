"""Comparing results with DuckDB and with expected rows."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files).create_view(path.stem)
    return connection


def rows_of(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        exact = [
            _sort_key(item) for item in value if not isinstance(item, float | None)
        ]
        return 3, [repr(exact), *(_sort_key(item) for item in value)]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (0, 0) if value is None else (2, value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """The same rows in any order, with doubles equal to nine digits."""
    found = rows_of(actual.toArrow()) if isinstance(actual, DataFrame) else actual
    found = sorted(found, key=_sort_key)
    wanted = sorted(expected, key=_sort_key)
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"
    for row, other in zip(found, wanted):
        assert _values_equal(row, other), f"{row} instead of {other}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """The same column names, types and rows as the SQL gives on the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    found = actual.toArrow()

    def kind(field: pa.Field) -> tuple:
        inner = field.type.value_type.id if pa.types.is_list(field.type) else None
        return field.name, field.type.id, inner

    assert [kind(field) for field in found.schema] == [
        kind(field) for field in expected.schema
    ]
    assert_rows_equal(rows_of(found), rows_of(expected))


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def read_pandas_table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def read_labelled_pandas(folder: str) -> pd.DataFrame:
    train = read_pandas_table(folder, "claims_train")
    return train[np.isfinite(train.loss)]


def sql_to_pandas(sql: str, folder: str) -> pd.DataFrame:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def weighted_f1(true: pd.Series, predicted: pd.Series) -> float:
    """The classes' F1 weighted by their true rows, computed the long way."""
    total = 0.0
    for label, support in true.value_counts().items():
        correct = ((true == label) & (predicted == label)).sum()
        if correct:
            precision = correct / (predicted == label).sum()
            recall = correct / support
            total += support * 2 * precision * recall / (precision + recall)
    return total / len(true)


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as ``explain`` prints it."""
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()
