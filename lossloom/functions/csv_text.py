"""Strict parsing of individual CSV lines and cells.

Spark's CSV reader silently repairs malformed quotes and trims numbers. Auditing needs to identify
the error in each line, so these expressions follow RFC 4180 strictly. The patterns use possessive
quantifiers, so matching takes linear time and constant stack space for cells of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossloom.functions.columns import is_finite

# Cell types, ordered from narrowest to widest.
CELL_TYPES = ("int", "bigint", "double", "string")

_CELL = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE = rf"\A(?:{_CELL})(?:,(?:{_CELL}))*+\z"
_CLAIM_ID = r"\A[0-9]{1,18}\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NOT_FINITE = r"\A(?i:nan|[+-]?inf(?:inity)?)\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_well_quoted(line: Column) -> Column:
    """Check that every double quote encloses a whole cell or is escaped by doubling inside one."""
    return ~line.contains('"') | line.rlike(_LINE)


def split_cells(line: Column) -> Column:
    """Split a correctly quoted line into unquoted cells. Empty cells become empty strings."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def is_claim_id(cell: Column) -> Column:
    """Check for 1 to 18 ASCII digits, which always fit in a bigint."""
    return cell.rlike(_CLAIM_ID)


def is_finite_decimal(cell: Column) -> Column:
    """Check for a finite double in ASCII digits, with optional sign, decimal point and exponent."""
    return F.when(cell.rlike(_DECIMAL), is_finite(cell.try_cast("double"))).otherwise(
        False
    )


def is_whole_number(cell: Column) -> Column:
    """Check for an optionally signed ASCII integer that fits in a bigint."""
    return cell.rlike(_INTEGER) & cell.try_cast("bigint").isNotNull()


def is_number(cell: Column) -> Column:
    """Check for a finite decimal or a common spelling of NaN or infinity."""
    return is_finite_decimal(cell) | cell.rlike(_NOT_FINITE)


def cell_type_rank(cell: Column) -> Column:
    """Return the ``CELL_TYPES`` index of the narrowest type for the cell, or null if empty."""
    bigint_value = F.when(cell.rlike(_INTEGER), cell.try_cast("bigint"))
    return (
        F.when(cell == "", None)
        # Fast path: numbers start with a digit, sign or dot, so most category codes skip the regex.
        .when(cell >= "A", CELL_TYPES.index("string"))
        .when(bigint_value.between(-(2**31), 2**31 - 1), CELL_TYPES.index("int"))
        .when(bigint_value.isNotNull(), CELL_TYPES.index("bigint"))
        .when(is_finite_decimal(cell), CELL_TYPES.index("double"))
        .otherwise(CELL_TYPES.index("string"))
    )
