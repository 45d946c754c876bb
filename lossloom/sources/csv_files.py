"""Read CSV files with a header as typed claims or as numbered raw lines.

A path can be a file, a directory (read recursively) or a glob pattern.
"""

import csv
import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.operators.csv_lines import (
    LineFormat,
    validate_lines,
    parse_typed_lines,
    count_invalid_numbers,
)
from lossloom.operators.joins import lookup_join
from lossloom.operators.ranking import add_running_totals
from lossloom.sources.tables import pin_partitions
from lossloom.workspace import staged

LOG = logging.getLogger(__name__)

REJECTED_SCHEMA = (
    "line_id bigint, file_name string, line_no int, line_text string, reason string"
)
# Characters ignored when comparing headers: quotes, carriage returns and byte order marks.
_HEADER_IGNORED_CHARS = '"\r\ufeff'


@dataclass(frozen=True)
class ParsedCsv:
    """Parsed data lines, each with ``line`` metadata and typed columns or a ``rejection``."""

    lines: DataFrame

    @property
    def claims(self) -> DataFrame:
        """The typed columns of the accepted lines."""
        return self.lines.filter(F.isnull("rejection")).drop("line", "rejection")

    @property
    def rejected(self) -> DataFrame:
        """The rejected lines with their raw text, conforming to ``REJECTED_SCHEMA``."""
        return self.lines.filter(F.isnotnull("rejection")).select(
            "line.*", "rejection.*"
        )


def parse_lines(lines: DataFrame, line_format: LineFormat) -> ParsedCsv:
    """Parse numbered lines once and stage them as Parquet, since jobs reread their input often."""
    validated = validate_lines(lines, line_format).withColumn(
        "line", F.struct("line_id", "file_name", "line_no")
    )
    if "is_foreign" in lines.columns:
        verdict = F.when(F.col("is_foreign"), "other_header").otherwise(
            F.col("verdict")
        )
        validated = validated.withColumn("verdict", verdict)
    return ParsedCsv(
        staged(parse_typed_lines(validated, ["line"], line_format), "claims")
    )


def infer_and_parse(
    lines: DataFrame, header: list[str], strict: bool = False
) -> ParsedCsv:
    """Run ``parse_lines``, inferring each column's type from all of its values.

    A column is a string if it is non-numeric in most lines, and a double otherwise, so an isolated
    ``n/a`` rejects one line instead of changing the column's type. Categorical columns stay strings
    even if they look numeric, and ``id`` is a bigint. The input is parsed a second time only if
    additional string columns are found.
    """
    line_format = LineFormat(header, strict=strict)
    parsed = parse_lines(lines, line_format)
    reason_counts = dict(parsed.lines.groupBy("rejection.reason").count().collect())
    num_accepted = reason_counts.pop(None, 0)
    num_invalid = reason_counts.get("bad_number", 0)
    if num_invalid > num_accepted:
        counts = count_invalid_numbers(
            parsed.rejected.filter("reason = 'bad_number'"), line_format
        )
        if string_cols := [
            name
            for name, count in counts.items()
            if 2 * count > num_accepted + num_invalid
        ]:
            parsed = parse_lines(lines, replace(line_format, text=string_cols))
            reason_counts = dict(parsed.rejected.groupBy("reason").count().collect())
    if reason_counts:
        LOG.warning("Lines set aside, by reason: %s", reason_counts)
    return parsed


def read_csv_files(spark: SparkSession, path: str, strict: bool = False) -> ParsedCsv:
    """Read CSV files with a header, inferring the column types.

    A malformed line never fails the read or affects other lines. Column names come from
    ``read_header``, and a file with a different header is rejected entirely.
    """
    header = read_header(spark, path)
    header_mismatch = F.col("header") != _header_hash(F.lit(",".join(header)))
    lines = _read_numbered_lines(spark, path).withColumn("is_foreign", header_mismatch)
    return infer_and_parse(lines, header, strict)


def _scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )


def _header_hash(line: Column) -> Column:
    for character in _HEADER_IGNORED_CHARS:
        line = F.replace(line, F.lit(character))
    return F.xxhash64(line)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first file scanned, which is one of the largest."""
    first_row = _scan_text_files(spark, path).filter("split = 0").first()
    if first_row is None:
        raise InputError(f"There is no header line in {path}")
    return next(csv.reader([first_row.line_text.lstrip("\ufeff")]))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = pin_partitions(
        _scan_text_files(spark, path).withColumn(
            "read_order", F.monotonically_increasing_id()
        )
    )
    split_keys = ["file_name", "split"]
    file_window = Window.partitionBy("file_name").orderBy("split")
    header_hash = F.min_by(
        F.when(F.col("split") == 0, _header_hash(F.col("line_text"))), "read_order"
    )
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("size"),
        F.max("read_order").alias("last_read"),
        header_hash.alias("header"),
    )
    file_offsets = split_stats.withColumns(
        {
            "last_line_no": F.sum("size").over(file_window),
            "header": F.first("header").over(file_window),
        }
    )
    global_offsets = add_running_totals(
        file_offsets, [], split_keys, {"lines": F.col("size")}
    )
    offset_from_end = F.col("last_read") - F.col("read_order")
    return lookup_join(lines, global_offsets, split_keys, weight="size").select(
        (F.col("running_lines") - offset_from_end).alias("line_id"),
        "file_name",
        (F.col("last_line_no") - offset_from_end).cast("int").alias("line_no"),
        "line_text",
        "header",
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line at ``path`` as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    Files are not copied and need not fit in a single task. The first pass counts the lines in each
    split, and the second uses those counts as line number offsets.
    """
    return _read_numbered_lines(spark, path).drop("header")
