"""Allow or block URLs by host and path rules, using a sort-merge range join.

A rule's key is its host with the labels reversed, followed by its path. All keys with that prefix
form an interval, and any two intervals are either nested or disjoint. A sweep over the sorted
endpoints tracks the stack of open rules; URLs are merged into that order and match the top rule.
Both sides only need sorting, so the rule list can be as large as the crawl, and a skewed host is
spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.llm.frames import quoted_col, text_or_empty
from lossloom.operators.ranking import add_running_totals
from lossloom.workspace import ScratchFolder, checkpoint_rows

VERDICTS = ("allow", "block")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _reversed_labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sort_key(labels: Column, path: str) -> Column:
    """Build a binary sort key. Hosts never contain ``?``, so prefixes cannot match across hosts."""
    return F.concat(F.array_join(labels, "."), F.lit("?"), path).cast("binary")


def _forward_fill(df: DataFrame, order_by: Sequence[str], column: str) -> DataFrame:
    """Fill a column's nulls with the previous non-null value, one range partition per task."""
    partitioned = checkpoint_rows(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    order_key = F.when(F.col(column).isNotNull(), F.struct(*order_by))
    last_values = partitioned.groupBy("slice").agg(
        F.max_by(column, order_key).alias("last")
    )
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_over = last_values.select(
        "slice", F.last("last", True).over(preceding_window).alias("carried")
    )

    fill_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = F.coalesce(F.last(column, True).over(fill_window), "carried")
    max_partition_id = partitioned.agg(F.max("slice")).first()[0] or 0
    joined = partitioned.repartitionById(max_partition_id + 1, "slice").join(
        F.broadcast(carry_over), "slice"
    )
    return joined.withColumn(column, filled).drop("slice", "carried")


def _rule_intervals(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path. Among matches, the greatest ``rule`` struct wins."""
    host = _lower_ascii(text_or_empty("host")).alias("host")
    path = text_or_empty("path").alias("path")
    valid_rules = rules.select(host, path, "verdict").filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    )
    name = F.concat("host", "path")
    labels = _reversed_labels("host")
    rule = F.struct(
        F.length(name).alias("length"),
        F.size(labels).alias("labels"),
        name.alias("name"),
        "verdict",
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated.select(
        _sort_key(labels, "path").alias("key"), rule.alias("rule")
    )


def _innermost_rules(intervals: DataFrame) -> DataFrame:
    """Return the innermost rule that is open after each interval endpoint.

    The stack depth is the running sum of pushes and pops. After a pop, the top of the stack is the
    rule most recently pushed at that depth.
    """
    pushes = intervals.withColumn("step", F.lit(1))
    # 0xFF never occurs in UTF-8, so this bound sorts after every key with the same prefix.
    pops = intervals.select(
        F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step")
    )
    endpoints = pushes.unionByName(pops, allowMissingColumns=True)
    with_depth = add_running_totals(endpoints, [], ["key"], {"depth": F.col("step")})
    stack_tops = _forward_fill(with_depth, ["running_depth", "key"], "rule")
    return stack_tops.select("key", F.struct("rule").alias("top"))


def _lookup_keys(parsed_urls: DataFrame, max_depth: int) -> DataFrame:
    """Explode each URL into one ``key`` per host or parent domain of up to ``max_depth`` labels."""
    labels = _reversed_labels("host")
    depths = F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth))))
    key = _sort_key(F.slice(labels, 1, F.col("depth")), "path")
    return parsed_urls.withColumn("depth", depths).withColumn("key", key).drop("depth")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, matching ``rule`` and ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. Precedence goes to the longest rule, then the longer
    host, then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Each input row yields one output row, even
    with duplicate rows or duplicate or null ids. Other columns are ignored. A rule without a path
    covers its whole host; a rule without a host or a valid verdict is ignored.
    """
    if default not in VERDICTS:
        raise InputError(f"The default verdict must be one of {VERDICTS}")
    intervals = checkpoint_rows(_rule_intervals(rules))
    max_depth = intervals.agg(F.max("rule.labels")).first()[0] or 1

    parsed_urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        quoted_col(id_column).alias("id"),
        _lower_ascii(F.regexp_extract(text_or_empty(url), _URL_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(text_or_empty(url), _URL_PATTERN, 2).alias("path"),
    )
    with ScratchFolder(pages.sparkSession, "url-filters") as scratch:
        # Materialize the generated row ids so they stay stable across task retries.
        probes = _lookup_keys(scratch.staged(parsed_urls), max_depth)
        # Interval endpoints have a null row id, so they sort before URLs with the same key.
        merged = probes.unionByName(
            _innermost_rules(intervals), allowMissingColumns=True
        )
        candidates = _forward_fill(merged, ["key", "row"], "top").filter(
            F.isnotnull("row")
        )
    best_matches = candidates.groupBy(*parsed_urls.columns).agg(
        F.max("top.rule").alias("winner")
    )
    return best_matches.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("winner.name").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
