"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Texts and token lists are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.llm.decontamination import find_contamination
from lossloom.llm.examples import is_held_out
from lossloom.llm.frames import text_or_empty
from lossloom.llm.jaccard_join import similarity_classes
from lossloom.llm.licenses import scan_licenses
from lossloom.llm.line_dedup import drop_common_lines
from lossloom.llm.neighbours import build_index, nearest_neighbours
from lossloom.llm.quality import fit_quality
from lossloom.llm.substring_dedup import remove_repeats
from lossloom.llm.tokenization import encode
from lossloom.llm.toxicity import calibrate_thresholds, fit_toxicity, flag_toxic
from lossloom.llm.url_filters import judge_urls
from lossloom.operators.small_tables import create_small_table
from lossloom.sources.tables import read_table
from lossloom.workspace import checkpoint_rows

PIECE_MODEL = "piece_bpe_32k.model"

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. The remaining 20% is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))


def _list_digest(column_name: str) -> Column:
    return F.sha2(F.array_join(F.col(column_name).cast("array<string>"), ","), 256)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    documents = read_table(spark, sf_dir, "documents")
    return find_contamination(documents, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the crawl policy to each page and return the verdict and matching rule."""
    rules = create_small_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return judge_urls(read_table(spark, sf_dir, "pages"), rules)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "license", "dice", F.array_join("licenses", ",").alias("licenses")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return similarity_classes(read_table(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages from each document."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and decode them back to text."""
    documents = read_table(spark, sf_dir, "documents")
    return encode(documents, piece_model_path(), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        _list_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents."""
    return drop_common_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("kept_text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    documents = read_table(spark, sf_dir, "documents")
    labels = training_labels(spark, sf_dir)
    model = fit_toxicity(documents, labels)
    scored = checkpoint_rows(model.score(documents).select("doc_id", "lang", "score"))
    return flag_toxic(scored, calibrate_thresholds(scored, labels)).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected quality and whether its grade is likely to be at least 1."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_quality(documents, training_labels(spark, sf_dir))
    return model.score(documents, min_grade=1).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )
