"""Shared Spark helpers for corpus operators: batched text UDFs and null-safe and salted joins."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossloom.functions.columns import quoted, sum_or_zero
from lossloom.llm.shipping import ship_library
from lossloom.workspace import ScratchFolder

BATCH_BYTES = 1 << 19
DOCUMENT_KEY = ("id", "text_hash")
_SPLITS_PER_PARTITION = 4
_MIN_SPLIT_ROWS = 64


def quoted_col(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or backticks."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_slices(rows: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split rows into slices with a total size of at most ``limit`` plus one row."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_sizes // limit, prepend=-1)).tolist()
    return (rows[start:end] for start, end in zip(starts, [*starts[1:], len(rows)]))


def map_text_batches(
    func: Callable[..., Sequence],
    schema: str,
    text: str,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of whole texts and return a struct column matching ``schema``.

    ``func`` receives the texts as a list of UTF-8 bytes (empty for null), followed by one Arrow
    array per extra column. It returns one list or array per field. Batches are split by byte size,
    so memory use depends on ``batch_bytes`` and the longest text, not on partition size.
    """
    ship_library(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def to_arrow_array(values: Sequence, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in bounded_slices(
                batch, pc.binary_length(batch.field(0)), batch_bytes
            ):
                texts, *extra_arrays = rows.flatten()
                columns = map(
                    to_arrow_array, func(texts.to_pylist(), *extra_arrays), fields
                )
                yield pa.StructArray.from_arrays(list(columns), fields=fields)

    inputs = [text_or_empty(text).cast("binary"), *extra_cols]
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Mark the UDF nondeterministic, or Catalyst inlines it into filters on its result and reruns it.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(input_struct)


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    struct_name = unique_column_name(df, "record")
    extended_df = df.withColumn(struct_name, struct_col)
    field_names = extended_df.schema[struct_name].dataType.names
    return (
        extended_df.drop(*field_names).select("*", f"{struct_name}.*").drop(struct_name)
    )


def document_key(id_column: str, text: str) -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which distinguish documents with duplicate or null ids."""
    return [
        quoted_col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text)).alias("text_hash"),
    ]


def join_document_attributes(
    documents: DataFrame,
    attributes: DataFrame,
    id_column: str,
    text: str,
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join ``attributes`` as a struct column and return the joined DataFrame and the column name.

    ``attributes`` is a narrow table with one row per ``DOCUMENT_KEY``. The caller selects the join
    strategy by adding a hint to it or passing it through ``with_join_hint``.
    """
    struct_name = unique_column_name(documents, "facts")
    doc_id, text_hash = document_key(id_column, text)
    join_condition = doc_id.eqNullSafe(F.col(struct_name)["id"]) & (
        text_hash == F.col(struct_name)["text_hash"]
    )
    return (
        documents.join(
            attributes.select(F.struct("*").alias(struct_name)), join_condition, how
        ),
        struct_name,
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    scratch: ScratchFolder,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of any size with one row per key, salting hot keys to avoid skew.

    The lookup's ``weight`` is the number of rows in ``df`` with that key. A key that exceeds a
    quarter of the average partition size gets one salt bucket per such quarter, with rows assigned
    by hashing ``salt_columns``. Only these hot keys are broadcast, and there are at most four of
    them per shuffle partition.
    """
    staged_lookup = scratch.staged(lookup)
    n_splits = _SPLITS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    total_weight, max_weight = staged_lookup.agg(
        sum_or_zero("weight"), F.max("weight")
    ).first()
    rows_per_split = max(total_weight / n_splits, _MIN_SPLIT_ROWS)
    if (max_weight or 0) <= rows_per_split:
        return df.join(staged_lookup, list(join_keys), how)

    n_salts = F.ceil(F.col("weight") / rows_per_split)
    hot_keys = staged_lookup.where(n_salts > 1).select(
        *join_keys, n_salts.alias("salts")
    )
    salt = F.pmod(F.xxhash64(*salt_columns), F.coalesce("salts", F.lit(1)))
    salted_df = df.join(F.broadcast(hot_keys), list(join_keys), "left").withColumn(
        "salt", salt
    )
    replicated_lookup = staged_lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "salt"], how).drop(
        "salt", "salts"
    )
