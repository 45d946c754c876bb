"""Tokenize, validate and parse raw CSV lines (``file_name``, ``line_no``, ``line_text``).

Each line is validated independently, so a malformed line never affects another, a large file can
be split across tasks, and the same transformations work for batch and streaming.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.functions import csv_text
from lossloom.functions.columns import name_at, quoted, sum_or_zero
from lossloom.operators.cells import melt
from lossloom.operators.roles import is_categorical
from lossloom.schema import CLAIM_COLUMNS
from lossloom.workspace import checkpoint_rows

# Reasons for rejecting a line, in the order in which they are checked.
REJECTION_REASONS = ("bad_quoting", "bad_cell_count", "bad_id", "bad_number")


@dataclass(frozen=True)
class LineFormat:
    """Schema of a valid line. Categorical and ``text`` columns accept any value, ``id`` must be an
    integer, and all other cells must be empty or numeric.

    ``strict`` also rejects NaN, infinity, and ids with a sign or more than 18 digits.
    """

    columns: Sequence[str] = CLAIM_COLUMNS
    text: Collection[str] = ()
    strict: bool = True

    def type_of(self, name: str) -> str:
        """Return the SQL type of a column."""
        if name == "id":
            return "bigint"
        return "string" if is_categorical(name) or name in self.text else "double"

    def positions(self, sql_type: str) -> list[int]:
        """Return the positions of the columns with the given SQL type."""
        return [
            i for i, name in enumerate(self.columns) if self.type_of(name) == sql_type
        ]

    def typed_cells(self) -> list[str]:
        """Return SQL expressions that cast a line's ``cells`` to typed columns."""
        return [
            f"try_cast({_cell_expr(position)} AS {self.type_of(name)}) AS {quoted(name)}"
            for position, name in enumerate(self.columns)
        ]


DECLARED_FORMAT = LineFormat()


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``cells``, or set its ``verdict`` to header, blank or bad_quoting."""
    text = F.col("text")
    verdict = (
        F.when((F.col("line_no") == 1) | text.startswith("id,"), "header")
        .when(text == "", "blank")
        .when(~csv_text.is_well_quoted(text), "bad_quoting")
    )
    return (
        lines.withColumn("text", csv_text.strip_carriage_return(F.col("line_text")))
        .withColumn("verdict", verdict)
        .withColumn("cells", F.when(F.isnull("verdict"), csv_text.split_cells(text)))
        .drop("text")
    )


def validate_lines(
    lines: DataFrame, line_format: LineFormat = DECLARED_FORMAT
) -> DataFrame:
    """Add ``cells`` and a ``verdict``: header, blank, one of ``REJECTION_REASONS``, or accepted."""
    is_id = csv_text.is_claim_id if line_format.strict else csv_text.is_whole_number
    is_number = csv_text.is_finite_decimal if line_format.strict else csv_text.is_number

    def select_cells(sql_type: str) -> Column:
        exprs = ", ".join(
            f"get(cells, {position})" for position in line_format.positions(sql_type)
        )
        return F.expr(f"cast(array({exprs}) AS array<string>)")

    numbers_valid = F.forall(
        select_cells("double"), lambda cell: (cell == "") | is_number(cell)
    )
    verdict = (
        F.when(F.size("cells") != len(line_format.columns), "bad_cell_count")
        .when(~F.forall(select_cells("bigint"), is_id), "bad_id")
        .when(~numbers_valid, "bad_number")
        .otherwise("accepted")
    )
    return tokenize_lines(lines).withColumn("verdict", F.coalesce("verdict", verdict))


def _cell_expr(position: int) -> str:
    return f"if(get(cells, {position}) = '', null, get(cells, {position}))"


def drop_cells(judged: DataFrame) -> DataFrame:
    """Extract ``loss`` from accepted lines and drop ``cells``, which is far larger than a line."""
    loss_cell = F.expr(_cell_expr(CLAIM_COLUMNS.index("loss")))
    loss = F.when(F.col("verdict") == "accepted", loss_cell.try_cast("double"))
    return judged.withColumn("loss", loss).drop("cells")


def restore_accepted_cells(verdicts: DataFrame) -> DataFrame:
    """Rebuild ``cells`` for accepted lines after ``drop_cells``."""
    cells = csv_text.split_cells(csv_text.strip_carriage_return(F.col("line_text")))
    return verdicts.withColumn("cells", F.when(F.col("verdict") == "accepted", cells))


def parse_text_rows(
    lines: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS
) -> DataFrame:
    """Parse correctly quoted data lines into string columns.

    Missing and empty cells become null, and extra cells are ignored.
    """
    return (
        tokenize_lines(lines)
        .filter(F.isnull("verdict"))
        .selectExpr(
            *(
                f"{_cell_expr(position)} AS {quoted(name)}"
                for position, name in enumerate(columns)
            )
        )
    )


def parse_accepted_claims(judged: DataFrame) -> DataFrame:
    """Parse accepted lines with the declared schema, keeping their source file and line."""
    accepted_df = judged.filter(F.col("verdict") == "accepted")
    return accepted_df.selectExpr(
        "line_id", "file_name", "line_no", *DECLARED_FORMAT.typed_cells()
    )


def parse_typed_lines(
    judged: DataFrame,
    keep_cols: Sequence[str],
    line_format: LineFormat = DECLARED_FORMAT,
) -> DataFrame:
    """Return ``keep_cols`` for each data line, with either typed columns or a ``rejection``.

    ``rejection`` is a struct of ``line_text`` and ``reason``, so no line is stored in both forms.
    """
    is_accepted = F.col("verdict") == "accepted"
    rejection = F.when(
        ~is_accepted, F.struct("line_text", F.col("verdict").alias("reason"))
    )
    result = F.struct(
        F.when(is_accepted, F.col("cells")).alias("cells"), rejection.alias("rejection")
    )
    # Avoid filtering on the verdict: predicate pushdown would repeat the parse for every cell.
    data_lines = F.inline(
        F.when(~F.col("verdict").isin("header", "blank"), F.array(result))
    )
    return judged.select(*keep_cols, data_lines).selectExpr(
        *keep_cols, *line_format.typed_cells(), "rejection"
    )


def count_invalid_numbers(lines: DataFrame, line_format: LineFormat) -> dict[str, int]:
    """Count non-numeric values per numeric column, over lines with the expected cell count.

    Empty cells are ignored, and columns with no invalid values are omitted.
    """
    cells = melt(
        tokenize_lines(lines),
        F.when(F.size("cells") == len(line_format.columns), F.col("cells")),
    )
    non_empty_df = cells.filter(
        F.col("position").isin(line_format.positions("double")) & (F.col("value") != "")
    )
    counts = (
        non_empty_df.filter(~csv_text.is_number(F.col("value")))
        .groupBy("position")
        .count()
    )
    return {
        line_format.columns[position]: count for position, count in counts.collect()
    }


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Return the raw rejected lines, each with its ``reason``."""
    return judged.filter(F.col("verdict").isin(*REJECTION_REASONS)).select(
        "line_id", "file_name", "line_no", "line_text", F.col("verdict").alias("reason")
    )


def _count_verdicts(*verdicts: str) -> Column:
    return F.count_if(F.col("verdict").isin(*verdicts))


def reconcile_files(judged: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by verdict."""
    return judged.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        _count_verdicts("header").alias("header_lines"),
        _count_verdicts("blank").alias("blank_lines"),
        *(_count_verdicts(reason).alias(reason) for reason in REJECTION_REASONS),
        _count_verdicts("accepted").alias("accepted_lines"),
    )


def file_totals(verdicts: DataFrame) -> DataFrame:
    """Return accepted, rejected and labelled line counts and the total loss per file.

    Expects the output of ``drop_cells``. All four metrics are additive.
    """
    return verdicts.groupBy("file_name").agg(
        _count_verdicts("accepted").alias("accepted_lines"),
        _count_verdicts(*REJECTION_REASONS).alias("rejected_lines"),
        F.count("loss").alias("labelled_lines"),
        sum_or_zero("loss").alias("total_loss"),
    )


def infer_types(lines: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS) -> DataFrame:
    """Infer each column's widest type per file and overall, with non-empty cell counts per file.

    Only correctly quoted lines with the expected cell count are used. A column with only empty
    cells defaults to string.
    """
    complete_cells = F.when(F.size("cells") == len(columns), F.col("cells"))
    per_file = checkpoint_rows(
        melt(tokenize_lines(lines), complete_cells, ["file_name"])
        .withColumn("rank", csv_text.cell_type_rank(F.col("value")))
        .groupBy("file_name", "position")
        .agg(F.count("rank").alias("filled_cells"), F.max("rank").alias("file_rank"))
    )
    # Safe to broadcast: one row per column, regardless of the number of files.
    overall = per_file.groupBy("position").agg(F.max("file_rank").alias("overall_rank"))

    def get_type_name(rank_col: str) -> Column:
        return F.coalesce(name_at(csv_text.CELL_TYPES, rank_col), F.lit("string"))

    return per_file.join(F.broadcast(overall), "position").select(
        "file_name",
        name_at(columns, "position").alias("column_name"),
        "filled_cells",
        get_type_name("file_rank").alias("file_type"),
        get_type_name("overall_rank").alias("overall_type"),
    )
