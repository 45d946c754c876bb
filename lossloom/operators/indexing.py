"""Category indexing: map each column's values to 0-based indexes by descending frequency.

Ties are broken by ascending code point order. Null and unseen values share the next free index.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.functions.columns import array_of, quoted, text_literal, sum_or_zero
from lossloom.operators.cells import count_categories
from lossloom.operators.joins import lookup_join
from lossloom.operators.ranking import numbered, get_top_n_per_group
from lossloom.workspace import staged

# Vocabularies within both limits are inlined in the query plan; larger ones are joined.
INLINE_VALUES = 256
MAX_INLINE_BYTES = 256 << 10


def build_frequency_index(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index columns of any cardinality as (feature, category, category_index, row_count) rows."""
    counts = count_categories(rows, columns).filter(F.col("category").isNotNull())
    ranked = numbered(
        counts, ["position"], [F.desc("row_count"), "category"], "category_index"
    )
    return ranked.select(
        "feature", "category", F.col("category_index").cast("int"), "row_count"
    )


def index_new_categories(
    index_df: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Assign the next free indexes to feed values not in ``index_df``, in first-seen order."""
    first_message_id = F.min("message_id").alias("first_message_id")
    new_categories = (
        count_categories(feed, columns, first_message_id, using=["message_id"])
        .filter(F.col("category").isNotNull())
        .select("feature", "category", "first_message_id")
        .join(index_df, ["feature", "category"], "left_anti")
    )
    # Safe to broadcast: one row per column, regardless of cardinality.
    offsets = index_df.groupBy("feature").agg(
        (F.max("category_index") + 1).alias("next_free")
    )
    index = (F.coalesce("next_free", F.lit(0)) + F.col("arrival")).cast("int")
    return (
        numbered(new_categories, ["feature"], ["first_message_id"], "arrival")
        .join(F.broadcast(offsets), "feature", "left")
        .select(
            "feature", "category", index.alias("category_index"), "first_message_id"
        )
    )


def index_column(name: str) -> str:
    """Return the index column name for an input column."""
    return f"idx_{name}"


@dataclass(frozen=True)
class Vocabulary:
    """Fitted vocabulary of one column. ``values`` is ``None`` if it is too large to inline."""

    values: Sequence[str] | None = ()
    size: int = 0
    has_null: bool = False

    @property
    def categories(self) -> int:
        """The number of distinct values, including null if present."""
        return self.size + self.has_null


@dataclass(frozen=True)
class CategoryIndex:
    """A fitted index for encoding categorical columns.

    Low-cardinality columns, the only kind that tree models accept, are encoded by a projection with
    no shuffle. *Wide* columns, whose vocabularies are too large to inline, join to ``wide_table``.
    """

    vocabularies: Mapping[str, Vocabulary]
    wide_table: DataFrame | None = None

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        """Fit all columns in one pass, with a second pass only for those too large to inline."""
        vocabularies = dict.fromkeys(columns, Vocabulary())
        if columns:
            vocabularies |= _collect_inline_vocabularies(rows, columns)
        wide_cols = [name for name in columns if vocabularies[name].values is None]
        if not wide_cols:
            return cls(vocabularies)
        wide_table = staged(build_frequency_index(rows, wide_cols), "wide-index")
        for name, size in wide_table.groupBy("feature").count().collect():
            vocabularies[name] = Vocabulary(None, size, vocabularies[name].has_null)
        return cls(vocabularies, wide_table)

    @property
    def columns(self) -> list[str]:
        """The indexed columns, in order."""
        return list(self.vocabularies)

    @property
    def sizes(self) -> list[int]:
        """Each column's vocabulary size, which is also its index for null and unseen values."""
        return [vocabulary.size for vocabulary in self.vocabularies.values()]

    def apply(self, rows: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``idx_<column>`` for every indexed column.

        With ``strict``, a null or unseen value fails the job with an error naming the column.
        """
        input_cols = [quoted(name) for name in rows.columns]
        wide_cols = [
            name for name in self.columns if self.vocabularies[name].values is None
        ]
        for i, name in enumerate(wide_cols):
            rows = self._join_wide(staged(rows, "indexed") if i else rows, name)
        return rows.selectExpr(
            *input_cols, *(self.lookup_sql(name, strict) for name in self.columns)
        )

    def lookup_sql(self, name: str, strict: bool = False) -> str:
        """Return the SQL expression for ``idx_<name>``. A wide column must already be joined."""
        vocabulary = self.vocabularies[name]
        output_col = quoted(index_column(name))
        lookup = (
            output_col
            if vocabulary.values is None
            else _inline_lookup_expr(name, vocabulary)
        )
        error_expr = (
            f"raise_error({text_literal(f'Null or unseen value in column {name}.')})"
        )
        return f"coalesce({lookup}, {error_expr if strict else vocabulary.size}) AS {output_col}"

    def indexes(self) -> Column:
        """Return a row's indexes as one array. Use on the output of ``apply``."""
        return array_of(map(index_column, self.columns))

    def coverage(
        self, rows: DataFrame, keep_cols: Sequence[str], strict: bool = False
    ) -> DataFrame:
        """Return ``keep_cols``, ``indexes``, ``unseen_count`` and ``null_count`` for each row."""
        null_count = _count_true(f"{quoted(name)} IS NULL" for name in self.columns)
        null_or_unseen_count = _count_true(
            f"{quoted(index_column(name))} = {size}"
            for name, size in zip(self.columns, self.sizes)
        )
        return self.apply(rows.withColumn("null_count", null_count), strict).select(
            *keep_cols,
            self.indexes().alias("indexes"),
            (null_or_unseen_count - F.col("null_count")).alias("unseen_count"),
            "null_count",
        )

    def active_slots(self) -> Column:
        """Return the nonzero positions of a row's one-hot vector, in ascending order.

        Use on the output of ``apply``. Each column has a block with one slot per value. Null and
        unseen values encode as all zeros.
        """
        indexes = (quoted(index_column(name)) for name in self.columns)
        slots = (
            f"if({index} < {size}, {offset} + {index}, -1)"
            for index, size, offset in zip(
                indexes, self.sizes, accumulate(self.sizes, initial=0)
            )
        )
        return F.expr(f"array_remove(array({', '.join(slots)}), -1)")

    def unmatched_values(self) -> Column:
        """Return a row's values as an array, with null for those found in an inline vocabulary.

        The remaining values are unseen, unless the column is wide and ``wide_table`` contains them.
        """
        values = (
            f"if({_inline_lookup_expr(name, vocabulary)} IS NULL, {quoted(name)}, null)"
            for name, vocabulary in self.vocabularies.items()
        )
        return F.expr(f"array({', '.join(values)})")

    def _join_wide(self, rows: DataFrame, name: str) -> DataFrame:
        index_df = self.wide_table.filter(F.col("feature") == name).select(
            F.col("category").alias(name),
            F.col("category_index").alias(index_column(name)),
        )
        lookup_df = rows.groupBy(name).count().join(index_df, name, "left")
        return lookup_join(rows, lookup_df, [name], weight="count")


def _count_true(conditions: Iterable[str]) -> Column:
    """Count the true conditions. Unlike higher-order array functions, this supports codegen."""
    return F.expr(f"array_size(array_remove(array({', '.join(conditions)}), false))")


def _inline_lookup_expr(name: str, vocabulary: Vocabulary) -> str:
    if not vocabulary.values:
        return "int(null)"
    entries = (
        f"{text_literal(value)}, {index}"
        for index, value in enumerate(vocabulary.values)
    )
    return f"try_element_at(map({', '.join(entries)}), {quoted(name)})"


def _collect_inline_vocabularies(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Vocabulary]:
    # Take two rows beyond the limit: one for null and one to detect that the limit is exceeded.
    order = [F.col("category").isNotNull(), F.desc("row_count"), "category"]
    top_values = get_top_n_per_group(
        count_categories(rows, columns), ["feature"], order, INLINE_VALUES + 2
    )
    can_inline = (F.count("category") <= INLINE_VALUES) & (
        sum_or_zero(F.octet_length("category")) <= MAX_INLINE_BYTES
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("place", "category")))[
        "category"
    ]
    summaries = top_values.groupBy("feature").agg(
        F.when(can_inline, F.array_compact(sorted_values)),
        F.count("category"),
        F.some(F.isnull("category")),
    )
    return {name: Vocabulary(*summary) for name, *summary in summaries.collect()}
