"""Equal-frequency loss buckets, used as class labels for the neural network."""

from pyspark.sql import DataFrame, SparkSession

from lossloom.functions.buckets import bucket_index
from lossloom.functions.columns import finite_or_null
from lossloom.operators.quantiles import (
    build_decode_table,
    compute_exact_cuts,
    exact_cuts,
)
from lossloom.queries import inputs
from lossloom.queries import sql_fragments as sql


def loss_quantile_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact cut points for up to 100 equal-frequency loss buckets."""
    return compute_exact_cuts(inputs.read_train_claims(spark, sf_dir), "loss")


LOSS_QUANTILE_CUTS_SQL = f"""
SELECT row_number() OVER (ORDER BY cut_value)::INT AS cut_number, * FROM {sql.EXACT_CUTS}
"""


def loss_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each training claim to its loss bucket."""
    claims = inputs.read_train_claims(spark, sf_dir)
    bucket = bucket_index("loss", exact_cuts(claims, "loss"))
    return claims.select(
        "id", finite_or_null("loss").alias("label"), bucket.alias("newlabel")
    )


LOSS_BUCKETS_SQL = f"""
WITH cuts AS {sql.EXACT_CUTS}
SELECT id, if(isfinite(loss), loss, NULL) AS label,
       if(isfinite(loss), {sql.bucket("loss")}, NULL) AS newlabel
FROM claims_train
"""


def bucket_decode_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each bucket to its mean loss and report the discretisation error."""
    claims = inputs.read_train_claims(spark, sf_dir)
    return build_decode_table(claims, "loss", exact_cuts(claims, "loss"))


BUCKET_DECODE_TABLE_SQL = f"""
WITH cuts AS {sql.EXACT_CUTS},
bounds AS (
    SELECT (row_number() OVER rising - 1)::INT AS bucket, lag(cut_value) OVER rising AS lower_cut,
           cut_value AS upper_cut
    FROM (SELECT cut_value FROM cuts UNION ALL SELECT NULL)
    WINDOW rising AS (ORDER BY cut_value NULLS LAST)),
decoded AS (
    SELECT *, avg(loss) OVER (PARTITION BY bucket) AS amount
    FROM (SELECT loss, {sql.bucket("loss")} AS bucket FROM {sql.LABELLED}))
SELECT bucket, lower_cut, upper_cut, count(loss) AS row_count, avg(loss) AS decoded_loss,
       avg(abs(loss - amount)) AS decode_mae
FROM bounds LEFT JOIN decoded USING (bucket) GROUP BY ALL
"""
