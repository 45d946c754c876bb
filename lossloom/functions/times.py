"""UTC date and week expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(ts_col: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(ts_col), "week")
