"""Boosted decision stumps on categorical columns, summed into an interpretable scorecard.

A split needs only the row count and residual sum of each *level* (a distinct value of a column).
Adjusting the predictions of one level lowers the residual sum of another by that adjustment times
their co-occurrence count. The claims are therefore scanned once for level statistics and once for
co-occurrences, regardless of the number of boosting rounds, and no per-claim residuals are stored.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.functions.columns import double_literal, quoted, text_literal, sum_or_zero
from lossloom.functions.metrics import population_variance
from lossloom.operators.associations import RESIDENT_LEVELS, cooccurrence_matrix
from lossloom.operators.cells import count_categories, cells
from lossloom.operators.indexing import MAX_INLINE_BYTES, CategoryIndex, Vocabulary
from lossloom.operators.joins import lookup_join
from lossloom.operators.ranking import add_running_totals
from lossloom.operators.small_tables import create_small_table
from lossloom.workspace import checkpoint_rows

# Relative tolerance within which an SSE reduction counts as tied with the largest.
_TIE_TOLERANCE = 1e-9
# A reduction below this fraction of the sum of squared losses is floating-point noise.
_NOISE_TOLERANCE = 1e-24
# A split's reduction in the sum of squared errors (SSE). Must be valid in both Spark and pandas.
_SSE_REDUCTION_EXPR = (
    "running_residual * running_residual / running_rows + (total_residual - running_residual)"
    " * (total_residual - running_residual) / (total_rows - running_rows)"
)
_SCORECARD_SCHEMA = "feature string, category string, adjustment double"


class Scorecard(NamedTuple):
    """Additive model: ``base`` plus the ``adjustments`` for a claim's values in ``columns``."""

    base: float | None
    columns: Sequence[str]
    adjustments: DataFrame
    history: DataFrame

    def table(self) -> DataFrame:
        """Return the full scorecard, with the base amount in a row whose feature is null."""
        spark = self.adjustments.sparkSession
        return create_small_table(
            spark, [(None, None, self.base)], _SCORECARD_SCHEMA
        ).union(self.adjustments)

    def score(self, claims_df: DataFrame) -> DataFrame:
        """Return ``id`` and ``prediction`` for claims with unique ids.

        Unseen categories get no adjustment. Most scorecards are small enough to inline in the query
        plan and are applied in a single projection.
        """
        base = F.lit(self.base).cast("double")
        if _fits_on_driver(self.adjustments):
            return claims_df.select(
                "id", sum(self._lookups(), base).alias("prediction")
            )
        lookup_df = (
            count_categories(claims_df, self.columns)
            .unionByName(self.adjustments, allowMissingColumns=True)
            .groupBy("feature", F.col("category").alias("value"))
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("position", "row_count", "adjustment")
                )
            )
            .where(F.isnotnull("row_count"))
        )
        unpivoted_df = cells(claims_df, self.columns, ["id"])
        joined_df = lookup_join(
            unpivoted_df, lookup_df, ["position", "value"], weight="row_count"
        )
        return joined_df.groupBy("id").agg(
            (base + sum_or_zero("adjustment")).alias("prediction")
        )

    def _lookups(self) -> list[Column]:
        mappings = {name: {} for name in self.columns}
        for name, value, adjustment in self.adjustments.collect():
            mappings[name][value] = double_literal(adjustment)

        def build_lookup(column: str, mapping: dict[str | None, str]) -> Column:
            null_adjustment = mapping.pop(None, "0D")
            entries = ", ".join(
                f"{text_literal(value)}, {mapping[value]}" for value in mapping
            )
            lookup_expr = f"coalesce(try_element_at(map({entries}), {column}), 0D)"
            return F.expr(f"if({column} IS NULL, {null_adjustment}, {lookup_expr})")

        return [
            build_lookup(quoted(name), mapping) for name, mapping in mappings.items()
        ]


def _fits_on_driver(levels_df: DataFrame) -> bool:
    num_levels, text_bytes = levels_df.agg(
        F.count("*"), sum_or_zero(F.octet_length("category"))
    ).first()
    return num_levels <= RESIDENT_LEVELS and text_bytes <= MAX_INLINE_BYTES


def fit_scorecard(
    labelled_df: DataFrame,
    columns: Sequence[str],
    max_rounds: int = 30,
    learning_rate: float = 0.1,
) -> Scorecard:
    """Fit up to ``max_rounds`` boosted stumps, stopping early if no split reduces the SSE.

    Ties are broken by column order, then in favour of the split that surcharges fewer rows.
    """
    row_count, base, variance = labelled_df.agg(
        F.count("*"), F.avg("loss"), F.coalesce(population_variance("loss"), F.lit(0.0))
    ).first()
    levels = _count_levels(labelled_df, columns, base or 0.0)
    sse = row_count * variance
    noise_threshold = _NOISE_TOLERANCE * row_count * (variance + (base or 0.0) ** 2)

    history = []
    for round_number in range(1, max_rounds + 1):
        split = levels.best_split()
        if split is None or split["reduction"] <= noise_threshold:
            break
        position = int(split["position"])
        surcharge_rows = int(split["running_rows"])
        surcharge = learning_rate * split["running_residual"] / surcharge_rows
        discount = (
            learning_rate
            * (split["total_residual"] - split["running_residual"])
            / (row_count - surcharge_rows)
        )
        levels.adjust(position, surcharge_rows, surcharge, discount)
        sse -= learning_rate * (2 - learning_rate) * split["reduction"]
        rmse = math.sqrt(max(sse, 0.0) / row_count)
        history.append(
            (round_number, columns[position], surcharge_rows, surcharge, discount, rmse)
        )

    history_schema = (
        "round_number int, feature string, surcharge_rows bigint, "
        "surcharge double, discount double, rmse double"
    )
    selected_features = list(dict.fromkeys(feature for _, feature, *_ in history))
    return Scorecard(
        base,
        selected_features,
        levels.adjustments().where(F.col("feature").isin(selected_features)),
        create_small_table(labelled_df.sparkSession, history, history_schema),
    )


class _LocalLevels:
    """Split search for levels that fit on the driver (the usual case). Rounds run no Spark jobs."""

    def __init__(
        self, labelled_df: DataFrame, columns: Sequence[str], counts_df: DataFrame
    ):
        self.spark = labelled_df.sparkSession
        index_ordered_df = counts_df.orderBy(
            "position", F.isnull("category"), F.desc("row_count")
        )
        self.levels = index_ordered_df.toArrow().to_pandas().assign(adjustment=0.0)
        self.splits = self.levels
        vocabularies = {
            name: Vocabulary(list(values.dropna()), int(values.count()), values.hasnans)
            for name, values in self.levels.groupby("feature", sort=False).category
        }
        self.shared = cooccurrence_matrix(labelled_df, CategoryIndex(vocabularies))

    def best_split(self) -> dict | None:
        sorted_pdf = self.levels.assign(
            mean=self.levels.residual / self.levels.row_count
        )
        sorted_pdf = sorted_pdf.sort_values(
            ["position", "mean"], ascending=[True, False]
        )
        by_column = sorted_pdf.groupby("position")
        self.splits = sorted_pdf.assign(
            running_rows=by_column.row_count.cumsum(),
            running_residual=by_column.residual.cumsum(),
            total_rows=by_column.row_count.transform("sum"),
            total_residual=by_column.residual.transform("sum"),
        )
        candidates_pdf = self.splits.query("running_rows < total_rows").eval(
            f"reduction = {_SSE_REDUCTION_EXPR}"
        )
        tied_pdf = candidates_pdf[
            candidates_pdf.reduction
            >= candidates_pdf.reduction.max() * (1 - _TIE_TOLERANCE)
        ]
        return None if tied_pdf.empty else tied_pdf.iloc[0].to_dict()

    def adjust(
        self, position: int, surcharge_rows: int, surcharge: float, discount: float
    ) -> None:
        deltas = np.where(
            self.splits.running_rows.sort_index() <= surcharge_rows, surcharge, discount
        )
        deltas[self.levels.position != position] = 0.0
        self.levels["residual"] -= self.shared @ deltas
        self.levels["adjustment"] += deltas

    def adjustments(self) -> DataFrame:
        rows = self.levels[["feature", "category", "adjustment"]].itertuples(
            index=False
        )
        return create_small_table(self.spark, rows, _SCORECARD_SCHEMA)


class _DistributedLevels:
    """Distributed split search for any number of levels.

    Runs a few Spark jobs per round, plus one scan of the claims per selected column.
    """

    def __init__(
        self, labelled_df: DataFrame, columns: Sequence[str], counts_df: DataFrame
    ):
        self.labelled, self.columns = labelled_df, columns
        self.levels = counts_df.withColumn("adjustment", F.lit(0.0))
        self.shared: dict[int, DataFrame] = {}
        self.splits = self.levels

    def best_split(self) -> dict | None:
        self.splits = add_running_totals(
            self.levels,
            ["position"],
            [(F.col("residual") / F.col("row_count")).desc(), "category"],
            {"rows": F.col("row_count"), "residual": F.col("residual")},
        )
        candidates_df = self.splits.where("running_rows < total_rows").selectExpr(
            "*", f"{_SSE_REDUCTION_EXPR} AS reduction"
        )
        max_reduction = candidates_df.agg(F.max("reduction")).scalar()
        tied_df = candidates_df.where(
            F.col("reduction") >= max_reduction * (1 - _TIE_TOLERANCE)
        )
        best_row = tied_df.orderBy("position", "running_rows").first()
        return best_row and best_row.asDict()

    def adjust(
        self, position: int, surcharge_rows: int, surcharge: float, discount: float
    ) -> None:
        if position not in self.shared:
            tagged_df = self.labelled.withColumn(
                "chosen", self.labelled[self.columns[position]]
            )
            counts_df = count_categories(tagged_df, self.columns, by=["chosen"]).drop(
                "feature"
            )
            self.shared[position] = checkpoint_rows(counts_df)
        cooccurrence_df = self.shared[position]
        delta = F.when(F.col("running_rows") <= surcharge_rows, surcharge).otherwise(
            discount
        )
        deltas_df = (
            self.splits.where(F.col("position") == position)
            .select(F.col("category").alias("chosen"), delta.alias("amount"))
            .unionByName(cooccurrence_df.select("chosen"), allowMissingColumns=True)
            .groupBy("chosen")
            .agg(F.max("amount").alias("amount"), F.count("*").alias("uses"))
        )
        updates_df = lookup_join(
            cooccurrence_df, deltas_df, ["chosen"], weight="uses"
        ).select(
            "position",
            "category",
            (-F.col("amount") * F.col("row_count")).alias("residual"),
            F.when(F.col("position") == position, F.col("amount")).alias("adjustment"),
        )
        sums = (
            F.sum(name).alias(name) for name in ("row_count", "residual", "adjustment")
        )
        self.levels = checkpoint_rows(
            self.levels.unionByName(updates_df, allowMissingColumns=True)
            .groupBy("position", "category")
            .agg(F.max("feature").alias("feature"), *sums)
        )

    def adjustments(self) -> DataFrame:
        return self.levels.select("feature", "category", "adjustment")


def _count_levels(
    labelled_df: DataFrame, columns: Sequence[str], base: float
) -> _LocalLevels | _DistributedLevels:
    residual = F.sum(F.col("loss") - base).alias("residual")
    counts_df = checkpoint_rows(
        count_categories(labelled_df, columns, residual, using=["loss"])
    )
    use_local = _fits_on_driver(counts_df) and not counts_df.isEmpty()
    return (_LocalLevels if use_local else _DistributedLevels)(
        labelled_df, columns, counts_df
    )
