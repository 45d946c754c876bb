"""Co-occurrence counts and association measures for categorical columns.

A *level* is one value of one column. For low-cardinality columns, level co-occurrences are computed
with one matrix product per block of rows, which avoids generating thousands of value pairs per row.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.operators.cells import count_categories
from lossloom.operators.indexing import CategoryIndex
from lossloom.operators.joins import lookup_join
from lossloom.operators.small_tables import create_small_table
from lossloom.workspace import ScratchFolder

# Maximum number of levels held on the driver. Their co-occurrence matrix takes 32 MB.
RESIDENT_LEVELS = 2000

# Rows per matrix product: small enough to fit in task memory and keep float32 counts exact.
_BLOCK_ROWS = 5000
_MIN_REPORTED_VALUE = 0.001

# Contingency table statistics per column pair: the number of observed value pairs, and the sum of
# n_ij^2 / (n_i * n_j) over those pairs. That sum equals 1 + chi-squared / n.
type _Tables = dict[frozenset[str], tuple[int, float]]


def cooccurrence_matrix(rows: DataFrame, index: CategoryIndex) -> np.ndarray:
    """Count the rows for each pair of levels by summing per-partition counts."""
    cardinalities = [
        vocabulary.categories for vocabulary in index.vocabularies.values()
    ]
    offsets = np.cumsum([0, *cardinalities[:-1]])
    num_levels = sum(cardinalities)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_levels, num_levels), np.int64)
        for batch in batches:
            indexes = (
                batch.column(0).flatten().to_numpy().reshape(-1, len(cardinalities))
            )
            for start in range(0, len(indexes), _BLOCK_ROWS):
                block = indexes[start : start + _BLOCK_ROWS] + offsets
                one_hot = np.zeros((len(block), num_levels), np.float32)
                np.put_along_axis(one_hot, block, 1, axis=1)
                counts += (one_hot.T @ one_hot).astype(np.int64)
        nonzero = np.flatnonzero(np.triu(counts))
        yield pa.record_batch({"cell": nonzero, "rows": counts.flat[nonzero]})

    partial_counts = (
        index.apply(rows)
        .select(index.indexes())
        .mapInArrow(count_partition, "cell long, rows long")
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("rows").alias("rows")).toArrow()
    upper = np.zeros((num_levels, num_levels))
    upper.flat[totals["cell"].to_numpy()] = totals["rows"].to_numpy()
    return np.maximum(upper, upper.T)


def _narrow_tables(rows: DataFrame, index: CategoryIndex) -> _Tables:
    if len(index.columns) < 2:
        return {}
    counts = cooccurrence_matrix(rows, index)
    terms = counts**2 / np.outer(counts.diagonal(), counts.diagonal())
    offsets = list(
        accumulate(
            (vocab.categories for vocab in index.vocabularies.values()), initial=0
        )
    )
    slices = dict(zip(index.columns, map(slice, offsets, offsets[1:])))
    blocks = {
        frozenset((a, b)): terms[slices[a], slices[b]]
        for a, b in combinations(slices, 2)
    }
    return {
        pair: (np.count_nonzero(block), block.sum()) for pair, block in blocks.items()
    }


def _wide_tables(rows: DataFrame, column: str, other_columns: Sequence[str]) -> _Tables:
    """Compute contingency statistics in Spark for one column of any cardinality against others."""
    if not other_columns:
        return {}
    with ScratchFolder(rows.sparkSession, "value-pairs") as scratch:
        pairs = scratch.staged(count_categories(rows, other_columns, by=[column]))
        marginals = rows.groupBy(column).agg(
            F.count("*").alias("rows"), F.count("*").alias("weight")
        )
        joint_count = F.col("row_count").cast("double")
        per_value = (
            lookup_join(pairs, marginals, [column], "weight")
            .groupBy("feature", "category")
            .agg(
                F.count("*").alias("pairs"),
                (
                    F.sum(joint_count * joint_count / F.col("rows"))
                    / F.sum(joint_count)
                ).alias("terms"),
            )
        )
        totals = (
            per_value.groupBy("feature").agg(F.sum("pairs"), F.sum("terms")).collect()
        )
    return {
        frozenset((column, other)): (count, term_sum)
        for other, count, term_sum in totals
    }


def _cramers_v(term_sum: float, rows: int, k_a: int, k_b: int) -> float | None:
    """Compute bias-corrected Cramer's V (Bergsma, 2013) for cardinalities ``k_a`` and ``k_b``."""
    if min(k_a, k_b) < 2 or rows in (k_a, k_b):
        return None
    corrected_phi2 = max(0.0, term_sum - 1 - (k_a - 1) * (k_b - 1) / (rows - 1))
    v = math.sqrt(
        corrected_phi2 / min((k - 1) * (rows - k) / (rows - 1) for k in (k_a, k_b))
    )
    return 0.0 if v < _MIN_REPORTED_VALUE else min(v, 1.0)


def associations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the cardinalities, distinct value pair count and Cramer's V for each column pair.

    Null counts as a value. V is null if either column is constant or unique in every row.
    """
    vocabularies = CategoryIndex.fit(rows, columns).vocabularies
    row_count = rows.count()
    cardinalities = {name: vocabularies[name].categories for name in columns}
    inline_cols = sorted(
        (c for c in columns if vocabularies[c].values is not None),
        key=cardinalities.get,
    )
    level_totals = accumulate(map(cardinalities.get, inline_cols))
    low_cardinality = [
        name
        for name, total in zip(inline_cols, level_totals)
        if total <= RESIDENT_LEVELS
    ]
    high_cardinality = [name for name in columns if name not in low_cardinality]

    stats = {}
    if row_count:
        stats = _narrow_tables(
            rows, CategoryIndex({name: vocabularies[name] for name in low_cardinality})
        )
        for i, name in enumerate(high_cardinality):
            stats |= _wide_tables(rows, name, [*low_cardinality, *high_cardinality[:i]])

    def build_row(a: str, b: str) -> tuple:
        num_pairs, term_sum = stats.get(frozenset((a, b)), (0, 0.0))
        return (
            a,
            b,
            cardinalities[a],
            cardinalities[b],
            num_pairs,
            _cramers_v(term_sum, row_count, cardinalities[a], cardinalities[b]),
        )

    schema = (
        "feature_a string, feature_b string, values_a bigint, values_b bigint, "
        "combinations bigint, cramers_v double"
    )
    return create_small_table(
        rows.sparkSession, starmap(build_row, combinations(columns, 2)), schema
    )
