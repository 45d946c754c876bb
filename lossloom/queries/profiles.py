"""Exact column profiles of the claim tables."""

from pyspark.sql import DataFrame, SparkSession

from lossloom.learning.trees import FOREST_BINS
from lossloom.operators import category_profiles
from lossloom.operators.associations import associations
from lossloom.operators.continuous_profiles import (
    profile_continuous_columns,
    compute_correlations,
)
from lossloom.operators.roles import labelled, union_claims, union_sources
from lossloom.queries import inputs
from lossloom.queries import sql_fragments as sql
from lossloom.schema import CATEGORICAL, CLAIM_COLUMNS, CONTINUOUS, WIDE_CATEGORICAL
from lossloom.sources.tables import read_table, ensure_min_partitions

_NUMERIC_COLUMNS = (*CONTINUOUS, "loss")


def category_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each categorical column: cardinality, null count, singleton count and mode."""
    return category_profiles.column_profile(
        inputs.read_train_claims(spark, sf_dir), CATEGORICAL
    )


CATEGORY_COLUMN_PROFILE_SQL = f"""
WITH counts AS (
    SELECT feature, category, count(*) AS n FROM {sql.cells("claims_train", CATEGORICAL)}
    GROUP BY ALL)
SELECT feature, position::INT AS cat_index, count(category) AS cat_num,
       coalesce(max(n) FILTER (category IS NULL), 0) AS null_rows,
       count(category) FILTER (n = 1) AS single_values,
       first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_category,
       coalesce(max(n) FILTER (category IS NOT NULL), 0) AS top_rows,
       row_number() OVER (ORDER BY count(category) DESC, position)::INT AS width_rank
FROM {sql.names(CATEGORICAL)} LEFT JOIN counts USING (feature) GROUP BY feature, position
"""


def mixed_type_cardinality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the mixed-type ``lineitem`` table to find candidate categorical columns."""
    return category_profiles.mixed_type_profile(read_table(spark, sf_dir, "lineitem"))


MIXED_TYPE_CARDINALITY_SQL = """
SELECT *, distinct_values + (null_rows > 0)::INT <= 32 AS fits_bins
FROM (SELECT column_name, row_number() OVER ()::INT AS column_position FROM (DESCRIBE lineitem))
JOIN (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM lineitem)
      ON COLUMNS(*) INTO NAME column_name VALUE distinct_values) USING (column_name)
JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM lineitem)
      ON COLUMNS(*) INTO NAME column_name VALUE null_rows) USING (column_name)
"""


def category_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the training claims per value of every categorical column."""
    return category_profiles.compute_value_frequencies(
        inputs.read_train_claims(spark, sf_dir), CATEGORICAL
    )


CATEGORY_VALUE_COUNTS_SQL = f"""
SELECT feature, category, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM claims_train) AS row_share
FROM {sql.cells("claims_train", CATEGORICAL)} GROUP BY feature, category
"""


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each categorical column's ten most frequent values and their cumulative share."""
    return category_profiles.get_top_values(
        inputs.read_train_claims(spark, sf_dir), CATEGORICAL
    )


TOP_CATEGORIES_SQL = f"""
SELECT feature, category_index + 1 AS place, category, row_count,
       sum(row_count) OVER (PARTITION BY feature ORDER BY category_index)
           / sum(row_count) OVER (PARTITION BY feature) AS covered_share
FROM {sql.category_index("claims_train", CATEGORICAL)} QUALIFY place <= 10
"""


def feature_column_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each column's role, encoded name and vector position from its name and cardinality."""
    train_df = inputs.read_train_claims(spark, sf_dir)
    combined_df = union_claims(train_df, inputs.read_test_claims(spark, sf_dir))
    return category_profiles.build_column_plan(combined_df, train_df.columns)


FEATURE_COLUMN_PLAN_SQL = f"""
WITH widths AS (
    SELECT feature, count(DISTINCT [category]) AS width
    FROM {sql.cells(sql.ALL_CLAIMS, CATEGORICAL)} GROUP BY feature),
roles AS (
    SELECT *, if(feature LIKE 'cat%', coalesce(width, 0), NULL) AS categories,
           CASE WHEN feature = 'id' THEN 'id' WHEN feature = 'loss' THEN 'label'
                WHEN categories > 32 THEN 'dropped' WHEN categories <= 32 THEN 'categorical'
                ELSE 'continuous' END AS role,
           role IN ('categorical', 'continuous') AS in_vector
    FROM {sql.names(CLAIM_COLUMNS)} LEFT JOIN widths USING (feature))
SELECT feature AS column_name, role,
       CASE role WHEN 'label' THEN 'label' WHEN 'categorical' THEN 'idx_' || feature
                 WHEN 'dropped' THEN NULL ELSE feature END AS output_name,
       categories,
       if(in_vector, row_number() OVER (PARTITION BY in_vector ORDER BY position) - 1, NULL)::INT
           AS vector_position
FROM roles
"""


def tree_bin_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check cardinalities against each bin limit in the random forest grid; count overflow rows."""
    return category_profiles.check_bin_limits(
        inputs.all_claims(spark, sf_dir), CATEGORICAL, FOREST_BINS
    )


TREE_BIN_CHECK_SQL = f"""
WITH counts AS (
    SELECT feature, count(*) AS n,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC) AS place
    FROM {sql.cells(sql.ALL_CLAIMS, CATEGORICAL)} GROUP BY feature, category)
SELECT feature, bins, count(n) AS categories, count(n) <= bins AS fits,
       coalesce(sum(n) FILTER (place > bins), 0)::BIGINT AS overflow_rows,
       count(n) > bins AND feature NOT IN {WIDE_CATEGORICAL} AS blocks_training
FROM (SELECT feature, unnest([32, 36, 40]) AS bins FROM {sql.names(CATEGORICAL)})
LEFT JOIN counts USING (feature) GROUP BY feature, bins
"""


def train_test_category_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count train-only and test-only categories and measure the distribution shift per column."""
    return category_profiles.compare_category_distributions(
        inputs.all_claims(spark, sf_dir), CATEGORICAL
    )


TRAIN_TEST_CATEGORY_GAP_SQL = f"""
WITH counts AS (
    SELECT feature, category, count(*) FILTER (source = 'train') AS train,
           count(*) FILTER (source = 'test') AS test
    FROM {sql.cells(sql.ALL_CLAIMS, CATEGORICAL, "source")} GROUP BY ALL)
SELECT feature, count(category) FILTER (train > 0 AND test > 0) AS shared_values,
       count(category) FILTER (test = 0) AS train_only_values,
       count(category) FILTER (train = 0) AS test_only_values,
       coalesce(sum(test) FILTER (train = 0 AND category IS NOT NULL), 0)::BIGINT
           AS unseen_test_rows,
       sum(abs(train / (SELECT nullif(count(*), 0) FROM claims_train)
               - test / (SELECT nullif(count(*), 0) FROM claims_test))) / 2 AS share_distance
FROM {sql.names(CATEGORICAL)} LEFT JOIN counts USING (feature) GROUP BY feature
"""


def continuous_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the continuous features and the loss, separately for training and test claims."""
    train_profile = profile_continuous_columns(
        inputs.read_train_claims(spark, sf_dir), _NUMERIC_COLUMNS
    )
    test_profile = profile_continuous_columns(
        inputs.read_test_claims(spark, sf_dir), CONTINUOUS
    )
    return union_sources(train_profile, test_profile)


CONTINUOUS_COLUMN_PROFILE_SQL = f"""
SELECT source, feature AS column_name, count(position) - count(x) AS missing_rows,
       count(x) AS finite_rows, count(DISTINCT x) AS distinct_values, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_dev
FROM (SELECT feature, unnest(['train', 'test']) AS source FROM {sql.names(_NUMERIC_COLUMNS)})
LEFT JOIN (SELECT *, if(isfinite(category), category, NULL) AS x
           FROM {sql.cells(sql.ALL_CLAIMS, _NUMERIC_COLUMNS, "source")}) USING (source, feature)
WHERE source = 'train' OR feature <> 'loss' GROUP BY source, feature
"""


def loss_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute loss statistics per value of every categorical column."""
    claims = labelled(inputs.read_train_claims(spark, sf_dir))
    return category_profiles.summarize_loss_by_category(claims, CATEGORICAL)


LOSS_BY_CATEGORY_SQL = f"""
SELECT feature, category, count(*) AS row_count, avg(loss) AS mean_loss,
       stddev_pop(loss) AS std_loss, max(loss) AS max_loss,
       avg(loss) / (SELECT nullif(avg(loss), 0) FROM {sql.LABELLED}) AS loss_ratio
FROM {sql.cells(sql.LABELLED, CATEGORICAL, "loss")} GROUP BY feature, category
"""


def continuous_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find redundant continuous features and those correlated with the loss."""
    return compute_correlations(
        ensure_min_partitions(inputs.read_train_claims(spark, sf_dir)), _NUMERIC_COLUMNS
    )


CONTINUOUS_CORRELATIONS_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM claims_train),
numbers AS (
    SELECT line, position, feature, if(isfinite(category), category, NULL) AS x
    FROM {sql.cells("numbered", _NUMERIC_COLUMNS, "line")}
    UNION ALL SELECT 0, position, feature, NULL FROM {sql.names(_NUMERIC_COLUMNS)})
SELECT a.feature AS column_a, b.feature AS column_b, count(a.x + b.x) AS row_count,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM numbers a JOIN numbers b ON a.line = b.line AND a.position < b.position GROUP BY ALL
"""


def category_associations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure pairwise association between categorical columns, to find redundant ones."""
    return associations(inputs.read_train_claims(spark, sf_dir), CATEGORICAL)
