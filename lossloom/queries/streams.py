"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.learning.base import fit_on_all
from lossloom.learning.storage import save_model
from lossloom.learning.trees import Forest
from lossloom.operators.indexing import CategoryIndex
from lossloom.queries import inputs
from lossloom.queries import sql_fragments as sql
from lossloom.schema import CATEGORICAL, KEPT_CATEGORICAL
from lossloom.streaming import claims, labels, monitors
from lossloom.workspace import new_folder


def stream_claim_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the message stream with a saved forest and join batch predictions for comparison."""
    folder = new_folder(spark, "stream-scoring")
    model = fit_on_all(Forest(), inputs.read_train_claims(spark, sf_dir))
    save_model(spark, model, f"{folder}/model")
    stream_scores = claims.score_messages(
        inputs.read_feed_stream(spark, sf_dir), f"{folder}/model", folder
    )
    batch_scores = (
        model.score(inputs.feed(spark, sf_dir), ["message_id"])
        .groupBy("message_id")
        .agg(F.max("prediction").alias("batch_prediction"))
    )
    return stream_scores.join(batch_scores, "message_id", "left")


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest CSV lines continuously into the typed table, with running totals per file."""
    folder = new_folder(spark, "stream-ingest")
    return claims.ingest_csv_lines(inputs.read_csv_line_stream(spark, sf_dir), folder)


CSV_FILE_TOTALS_SQL = f"""
SELECT file_name, count(*) FILTER (verdict = 'accepted') AS accepted_lines,
       count(*) FILTER (verdict LIKE 'bad%') AS rejected_lines,
       count(loss) AS labelled_lines, coalesce(sum(loss), 0) AS total_loss
FROM (SELECT *, if(verdict = 'accepted', cells[132], NULL)::DOUBLE AS loss FROM {sql.VALIDATED_LINES})
GROUP BY file_name
"""


def stream_cardinality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the cardinality profile and flag columns that exceed the tree bin limit."""
    folder = new_folder(spark, "stream-profile")
    return monitors.track_cardinality(
        inputs.read_feed_stream(spark, sf_dir), CATEGORICAL, folder
    )


FEED_CARDINALITY_SQL = f"""
WITH counts AS (
    SELECT feature, category, count(*) AS n, min(received_at) AS first_received_at
    FROM {sql.cells(sql.MESSAGES, CATEGORICAL, "received_at")} GROUP BY ALL)
SELECT feature, count(category) AS cat_num,
       coalesce(max(n) FILTER (category IS NULL), 0) AS null_messages, count(n) > 32 AS too_wide,
       max(first_received_at) FILTER (category IS NOT NULL) AS last_new_value_at
FROM {sql.names(CATEGORICAL)} LEFT JOIN counts USING (feature) GROUP BY feature
"""


def stream_unseen_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the feed for unseen categories, which indicate that the model needs refitting."""
    index = CategoryIndex.fit(inputs.all_claims(spark, sf_dir), KEPT_CATEGORICAL)
    folder = new_folder(spark, "stream-unseen")
    return monitors.track_unseen_categories(
        inputs.read_feed_stream(spark, sf_dir), index, folder
    )


UNSEEN_FEED_CATEGORIES_SQL = f"""
SELECT feature, category, count(*) AS messages, min(message_id) AS first_message_id,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {sql.cells(sql.MESSAGES, KEPT_CATEGORICAL, "message_id", "sent_at")}
ANTI JOIN {sql.category_index(sql.ALL_CLAIMS, KEPT_CATEGORICAL)} USING (feature, category)
WHERE category IS NOT NULL GROUP BY feature, category
"""


def stream_daily_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the daily estimate error against the MAE goal as settlements arrive."""
    folder = new_folder(spark, "stream-error")
    return monitors.track_daily_error(
        inputs.read_settlement_stream(spark, sf_dir), folder
    )


DAILY_ERROR_SQL = f"""
SELECT make_timestamp(epoch_us(settled_at))::DATE AS settled_day, count(*) AS pair_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(settled_at) > 86400000000) AS late_pairs,
       avg(abs(estimate - loss)) AS mae, sqrt(avg((estimate - loss) ** 2)) AS rmse,
       mae <= 1100 AS goal_met
FROM {sql.ESTIMATE_PAIRS} WHERE settled_at IS NOT NULL GROUP BY settled_day
"""


def stream_latest_settlement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each claim's current settled loss from a stream of settlements and revisions."""
    folder = new_folder(spark, "stream-labels")
    return labels.track_current_settlements(
        inputs.read_settlement_stream(spark, sf_dir), folder
    )


LATEST_SETTLEMENT_SQL = f"""
SELECT id, settlement_id, loss, settled_at, versions
FROM {sql.CURRENT_SETTLEMENTS}
JOIN (SELECT id, count(DISTINCT settlement_id) AS versions
      FROM claim_settlements WHERE isfinite(loss) GROUP BY id) USING (id)
"""


def stream_claim_settlement_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join messages to settlements in the following 30 days, for evaluating predictions."""
    return labels.match_messages_with_settlements(
        inputs.read_feed_stream(spark, sf_dir),
        inputs.read_settlement_stream(spark, sf_dir),
        new_folder(spark, "stream-matches"),
    )


CLAIM_SETTLEMENT_MATCH_SQL = """
SELECT DISTINCT message_id, settlement_id, id, loss AS label,
       (epoch_us(settled_at) - epoch_us(sent_at)) // 1000000 AS wait_seconds
FROM claim_feed JOIN claim_settlements USING (id)
WHERE isfinite(loss) AND epoch_us(settled_at) - epoch_us(sent_at) BETWEEN 0 AND 720 * 3600000000
"""
