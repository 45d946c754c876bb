"""Baseline models that can be computed exactly: category means, decision stumps and a scorecard."""

from pyspark.sql import DataFrame, SparkSession

from lossloom.operators.baselines import (
    category_mean_scores,
    cross_validate_category_means,
)
from lossloom.operators.roles import labelled
from lossloom.operators.sampling import with_portable_fold
from lossloom.operators.scorecard import fit_scorecard
from lossloom.operators.screening import find_best_single_splits
from lossloom.queries import inputs
from lossloom.queries import sql_fragments as sql
from lossloom.schema import CATEGORICAL, CONTINUOUS, FEATURES, KEPT_CATEGORICAL
from lossloom.sources.score_files import read_scores, write_scores
from lossloom.sources.tables import write_table
from lossloom.workspace import new_folder


def baseline_score_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a score file from the mean training loss per cat116 category, and read it back."""
    train_df = labelled(inputs.read_train_claims(spark, sf_dir))
    path = new_folder(spark, "baseline-scores")
    write_scores(
        category_mean_scores(
            train_df, inputs.read_test_claims(spark, sf_dir), "cat116"
        ),
        path,
    )
    return read_scores(spark, path)


BASELINE_SCORES_SQL = f"""
SELECT id, coalesce(mean_loss, (SELECT avg(loss) FROM {sql.LABELLED})) AS loss
FROM claims_test
LEFT JOIN (SELECT cat116, avg(loss) AS mean_loss FROM {sql.LABELLED} GROUP BY ALL) USING (cat116)
"""


def baseline_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate each column's category-mean predictor as a baseline for other models."""
    claims = with_portable_fold(labelled(inputs.read_train_claims(spark, sf_dir)))
    return cross_validate_category_means(claims, CATEGORICAL)


BASELINE_CROSS_VALIDATION_SQL = f"""
WITH claims AS (SELECT *, {sql.PORTABLE_HASH} % 10 AS fold FROM {sql.LABELLED}),
predicted AS (
    SELECT feature, fold, loss,
           avg(loss) OVER (PARTITION BY feature, category ORDER BY fold
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS own,
           (SELECT avg(loss) FROM claims WHERE claims.fold <> cell.fold) AS fallback
    FROM {sql.cells("claims", CATEGORICAL, "fold", "loss")} cell),
per_fold AS (
    SELECT feature, sqrt(avg((coalesce(own, fallback) - loss) ** 2)) AS rmse,
           avg(abs(coalesce(own, fallback) - loss)) AS mae, count(*) - count(own) AS fallbacks
    FROM predicted GROUP BY feature, fold)
SELECT feature, count(fallbacks)::INT AS folds, avg(rmse) AS mean_rmse, avg(mae) AS mean_mae,
       coalesce(sum(fallbacks), 0)::BIGINT AS fallback_rows
FROM {sql.names(CATEGORICAL)} LEFT JOIN per_fold USING (feature) GROUP BY feature
"""


def single_split_screening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen all features, including high-cardinality ones, by best-split variance reduction."""
    return find_best_single_splits(
        labelled(inputs.read_train_claims(spark, sf_dir)), CATEGORICAL, CONTINUOUS
    )


SINGLE_SPLIT_SCREENING_SQL = f"""
WITH claims AS {sql.LABELLED},
used AS (
    SELECT feature, avg(loss) OVER (PARTITION BY feature, category) AS x, category, loss
    FROM {sql.cells("claims", CATEGORICAL, "loss")}
    UNION ALL
    SELECT feature, category, NULL, loss
    FROM {sql.cells("claims", CONTINUOUS, "loss")} WHERE isfinite(category)),
whole AS (
    SELECT feature, count(*) AS n, sum(loss) AS s, var_pop(loss) AS variance
    FROM used GROUP BY ALL),
sides AS (
    SELECT feature, sum(count(*)) OVER low AS low_n, sum(sum(loss)) OVER low AS low_s
    FROM used GROUP BY feature, x, category
    WINDOW low AS (PARTITION BY feature ORDER BY x, category))
SELECT feature, coalesce(n, 0) AS row_count,
       coalesce(max(low_n / n * (n - low_n) / n * (low_s / low_n - (s - low_s) / (n - low_n)) ** 2)
           FILTER (low_n < n), 0) AS best_gain,
       best_gain / nullif(variance, 0) AS explained_share
FROM {sql.names(FEATURES)} LEFT JOIN whole USING (feature) LEFT JOIN sides USING (feature)
GROUP BY feature, n, variance
"""


def boosted_stump_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a boosted-stump scorecard, write its adjustment table and return the training history."""
    scorecard = fit_scorecard(
        labelled(inputs.read_train_claims(spark, sf_dir)), KEPT_CATEGORICAL
    )
    write_table(scorecard.table(), new_folder(spark, "scorecard"))
    return scorecard.history


def scorecard_score_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a score file of scorecard predictions, each of which can be verified by hand."""
    scorecard = fit_scorecard(
        labelled(inputs.read_train_claims(spark, sf_dir)), KEPT_CATEGORICAL
    )
    path = new_folder(spark, "scorecard-scores")
    write_scores(scorecard.score(inputs.read_test_claims(spark, sf_dir)), path)
    return read_scores(spark, path)
