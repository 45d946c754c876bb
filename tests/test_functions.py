"""Test column expressions against hand-computed values, standard library parsers and MLlib."""

import csv
from bisect import bisect_right
from itertools import product
from math import inf, nan

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F
from pytest import approx

from lossloom.functions import csv_text, metrics
from lossloom.functions.buckets import bucket_index
from lossloom.functions.columns import text_literal
from lossloom.operators.evaluation import regression_summary
from lossloom.operators.small_tables import create_small_table
from tests.compare import assert_rows_equal
from tests.made_up import EDGE_CASE_CODES

PAIRS = [(1.0, 2.0), (2.0, 2.0), (3.0, 4.0), (10.0, 7.0)]
PAIR_SCHEMA = "label double, prediction double"


def test_regression_metrics_in_both_argument_orders(spark):
    summary_df = regression_summary(
        create_small_table(spark, PAIRS, PAIR_SCHEMA), "label", "prediction"
    )
    assert_rows_equal(
        summary_df, [(4, 2.75, 2.75**0.5, 1.25, 0.78, 4.25, 23 / 67, 12.5625)]
    )


def test_regression_metrics_match_mllib(spark):
    predictions_df = create_small_table(spark, PAIRS, PAIR_SCHEMA)
    metric_names = ("mse", "rmse", "mae", "r2", "var")
    expected = [
        RegressionEvaluator(metricName=name).evaluate(predictions_df)
        for name in metric_names
    ]
    assert_rows_equal(
        predictions_df.agg(*metrics.regression_metrics("label", "prediction")),
        [expected],
    )


def test_variance_is_numerically_stable_with_large_offset(spark):
    df = create_small_table(spark, [(1e9 + step,) for step in (1, 2, 3)], "x double")
    assert df.agg(metrics.population_variance("x")).first()[0] == approx(2 / 3)


def test_bucket_index_counts_cuts_at_or_below_value(spark):
    invalid_values = [None, nan, inf, -inf]
    finite_values = [-0.0, *(step / 2 for step in range(-4, 12))]
    df = create_small_table(spark, zip(invalid_values + finite_values), "x double")
    for cuts in ([], [0.0], [-1.0, 0.0, 0.5, 2.0, 5.0]):
        expected = [None] * len(invalid_values) + [
            bisect_right(cuts, value) for value in finite_values
        ]
        assert [
            row[0] for row in df.select(bucket_index("x", cuts)).collect()
        ] == expected


def test_text_literal_preserves_special_characters(spark):
    assert (
        list(spark.range(1).selectExpr(*map(text_literal, EDGE_CASE_CODES)).first())
        == EDGE_CASE_CODES
    )


def test_csv_splitting_matches_reference_for_all_short_lines(spark):
    def parse_if_well_formed(line: str) -> list[str] | None:
        cells = next(csv.reader([line]))
        quoting_variants = (
            {'"' + cell.replace('"', '""') + '"'}
            | ({cell} if set(cell) <= {"a"} else set())
            for cell in cells
        )
        return cells if line in map(",".join, product(*quoting_variants)) else None

    lines = [
        "".join(chars) for size in range(1, 8) for chars in product('a,"', repeat=size)
    ]
    line_col = F.col("line")
    cells_col = F.when(
        csv_text.is_well_quoted(line_col), csv_text.split_cells(line_col)
    )
    result_df = create_small_table(spark, zip(lines), "line string").select(
        line_col, cells_col
    )
    assert dict(result_df.collect()) == {
        text: parse_if_well_formed(text) for text in lines
    }


def test_long_quoted_cell_is_not_truncated(spark):
    cell, line_col = 'x",' * 200_000, F.col("line")
    df = create_small_table(
        spark, [('a,"' + cell.replace('"', '""') + '"',)], "line string"
    )
    result_row = df.select(
        csv_text.is_well_quoted(line_col), csv_text.split_cells(line_col)
    ).first()
    assert tuple(result_row) == (True, ["a", cell])


def test_infers_narrowest_cell_type(spark):
    examples = {
        "int": ["0", "+7", "-2147483648", "0" * 30],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.", ".5", "-1E-3"],
        "string": ["1e999", "NaN", " 1", "1\n", "1d", "1,000", ".", "-", "\u0664"],
    }
    ranked_types = enumerate(csv_text.CELL_TYPES)
    expected = [
        (cell, rank) for rank, cell_type in ranked_types for cell in examples[cell_type]
    ]
    cells_df = create_small_table(
        spark, [*expected, ("", None)], "cell string, rank int"
    )
    result_df = cells_df.select("cell", csv_text.cell_type_rank(F.col("cell")))
    assert_rows_equal(result_df, [*expected, ("", None)])
