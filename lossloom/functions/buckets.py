"""Bucketize numeric values by split points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossloom.functions.columns import double_literal, is_finite, quoted


def bucket_index(value_col: str, splits: Sequence[float]) -> Column:
    """Return the number of ``splits`` at or below the value, or null if the value is not finite.

    ``splits`` must be ascending. Uses binary search, so 99 splits cost seven comparisons per row.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{quoted(value_col)} < {double_literal(splits[mid])}"
        return f"if({condition}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.when(is_finite(value_col), F.expr(build_search_sql(0, len(splits))))
