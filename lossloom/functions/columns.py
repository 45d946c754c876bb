"""Helpers for multi-column expressions and missing values.

Claim tables have over a hundred columns. Wide expressions are built as a single SQL string because
the Column API makes several Py4J calls per column.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Format a SQL string literal, hex-encoded to avoid escaping unless ASCII alphanumeric."""
    if value.isascii() and value.isalnum():
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def double_literal(value: float | None) -> str:
    """Format a finite number or ``None`` as a full-precision SQL double literal."""
    return "double(null)" if value is None else f"{float(value)!r}D"


def double_array(values: Iterable[float | None]) -> Column:
    """Build a literal array of doubles."""
    return F.expr(f"array({', '.join(map(double_literal, values))})")


def array_of(names: Iterable[str]) -> Column:
    """Combine the named columns into an array, preserving nulls."""
    return F.expr(f"array({', '.join(map(quoted, names))})")


def struct_of(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct. Structs sort field by field, nulls first."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def name_at(names: Iterable[str], index: str | Column) -> Column:
    """Look up the name at a zero-based index."""
    return F.get(F.expr(f"array({', '.join(map(text_literal, names))})"), index)


def is_finite(number: str | Column) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null, so safe to negate."""
    return F.isnotnull(number) & (F.abs(number) < math.inf)


def finite_sql(name: str, otherwise: float | None = None) -> str:
    """Build SQL that returns the column's value if finite, else ``otherwise``."""
    column = f"double({quoted(name)})"
    return f"if(abs({column}) < double('inf'), {column}, {double_literal(otherwise)})"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return F.expr(finite_sql(name))


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))
