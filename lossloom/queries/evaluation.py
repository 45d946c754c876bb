"""Evaluation of the claims desks' estimates against settled losses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossloom.functions.buckets import bucket_index
from lossloom.operators import evaluation
from lossloom.operators.quantiles import exact_cuts
from lossloom.operators.versions import current_settlements, estimate_pairs
from lossloom.queries import inputs
from lossloom.queries import sql_fragments as sql
from lossloom.schema import CATEGORICAL

_BUCKETED_PAIRS = f"""
WITH cuts AS {sql.EXACT_CUTS},
pairs AS (
    SELECT *, {sql.bucket("loss")} AS true_bucket, {sql.bucket("estimate")} AS predicted_bucket
    FROM {sql.ESTIMATE_PAIRS})"""

_SCOPED_PAIRS = """(
    SELECT 'desk' AS scope, * FROM pairs
    UNION ALL SELECT 'all', * REPLACE (NULL AS desk) FROM pairs)"""

_EMPTY_PAIRS_ROW = (
    "SELECT 'all' AS scope, 0 AS pair_count WHERE NOT EXISTS (FROM pairs)"
)


def _compute_bucket_confusion(
    spark: SparkSession, sf_dir: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    cuts = exact_cuts(inputs.read_train_claims(spark, sf_dir), "loss")
    pairs = estimate_pairs(inputs.settlements(spark, sf_dir), *group_columns)
    bucketed_df = pairs.withColumns(
        {name: bucket_index(name, cuts) for name in ("loss", "estimate")}
    )
    return evaluation.compute_confusion_counts(
        bucketed_df, "loss", "estimate", group_columns
    )


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute five regression metrics per desk and overall, also with loss and estimate swapped."""
    pairs = estimate_pairs(inputs.settlements(spark, sf_dir), "desk")
    compute_metrics = partial(evaluation.regression_summary, pairs, "loss", "estimate")
    return evaluation.summarize_with_overall("desk", compute_metrics)


REGRESSION_METRICS_SQL = f"""
WITH pairs AS {sql.ESTIMATE_PAIRS}
SELECT scope, desk, count(*) AS pair_count, avg((estimate - loss) ** 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(estimate - loss)) AS mae, 1 - mse / nullif(var_pop(loss), 0) AS r2,
       avg((estimate - mean_loss) ** 2) AS explained_variance,
       1 - mse / nullif(var_pop(estimate), 0) AS r2_swapped,
       avg((loss - mean_estimate) ** 2) AS explained_variance_swapped
FROM (SELECT *, avg(loss) OVER own AS mean_loss, avg(estimate) OVER own AS mean_estimate
      FROM {_SCOPED_PAIRS} WINDOW own AS (PARTITION BY scope, desk))
GROUP BY scope, desk
UNION ALL BY NAME {_EMPTY_PAIRS_ROW}
"""


def bucket_weighted_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for the estimates, treating loss buckets as classes."""
    confusion_counts = _compute_bucket_confusion(spark, sf_dir, ["desk"])
    compute_metrics = partial(evaluation.classification_summary, confusion_counts)
    return evaluation.summarize_with_overall("desk", compute_metrics)


BUCKET_WEIGHTED_F1_SQL = f"""{_BUCKETED_PAIRS},
scoped AS {_SCOPED_PAIRS},
classes AS (
    SELECT scope, desk, true_bucket AS bucket, count(*) AS support,
           count(*) FILTER (true_bucket = predicted_bucket) AS correct
    FROM scoped GROUP BY ALL)
SELECT scope, desk, sum(support)::BIGINT AS pair_count, sum(correct) / sum(support) AS accuracy,
       sum(support * 2 * correct / (support + predicted)) / sum(support) AS weighted_f1
FROM (SELECT *, (SELECT count(*) FROM scoped s
                 WHERE s.scope = c.scope AND s.desk IS NOT DISTINCT FROM c.desk
                     AND s.predicted_bucket = c.bucket) AS predicted
      FROM classes c)
GROUP BY scope, desk
UNION ALL BY NAME {_EMPTY_PAIRS_ROW}
"""


def bucket_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix of true and predicted loss buckets."""
    return evaluation.add_confusion_rates(_compute_bucket_confusion(spark, sf_dir))


BUCKET_CONFUSION_MATRIX_SQL = f"""{_BUCKETED_PAIRS}
SELECT true_bucket, predicted_bucket, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY true_bucket) AS share_of_true,
       count(*) / sum(count(*)) OVER (PARTITION BY predicted_bucket) AS share_of_predicted
FROM pairs GROUP BY true_bucket, predicted_bucket
"""


def error_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute error metrics per category to find where estimates are least accurate."""
    latest_settlements = current_settlements(
        inputs.settlements(spark, sf_dir), "estimate"
    )
    return evaluation.compute_error_by_category(
        inputs.read_test_claims(spark, sf_dir), latest_settlements, CATEGORICAL
    )


ERROR_BY_CATEGORY_SQL = f"""
WITH settled AS (
    SELECT * FROM claims_test JOIN {sql.CURRENT_SETTLEMENTS} USING (id) WHERE isfinite(estimate))
SELECT feature, category, count(*) AS claim_count, avg(loss) AS mean_loss,
       avg(estimate) AS mean_estimate, avg(abs(estimate - loss)) AS mae,
       sqrt(avg((estimate - loss) ** 2)) AS rmse
FROM {sql.cells("settled", CATEGORICAL, "loss", "estimate")} GROUP BY feature, category
"""


def error_by_loss_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each loss bucket's MAE and its share of the total absolute and squared error."""
    cuts = exact_cuts(inputs.read_train_claims(spark, sf_dir), "loss")
    return evaluation.compute_error_by_bucket(
        estimate_pairs(inputs.settlements(spark, sf_dir)), cuts
    )


ERROR_BY_LOSS_BUCKET_SQL = f"""{_BUCKETED_PAIRS},
errors AS (SELECT *, abs(estimate - loss) AS error FROM pairs)
SELECT true_bucket AS bucket, count(*) AS pair_count, avg(loss) AS mean_loss,
       avg(estimate) AS mean_estimate, avg(error) AS mae,
       sum(error) / (SELECT nullif(sum(error), 0) FROM errors) AS absolute_error_share,
       sum(error ** 2) / (SELECT nullif(sum(error ** 2), 0) FROM errors) AS squared_error_share
FROM errors GROUP BY true_bucket
"""
