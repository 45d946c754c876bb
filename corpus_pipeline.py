"""Preprocess a training corpus, from raw documents to token ids.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
including any extra ones. All stages accept duplicate ids and nulls in any column, and return an
empty DataFrame for empty input.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.llm.decontamination import find_contamination
from lossloom.llm.jaccard_join import drop_near_duplicates
from lossloom.llm.line_dedup import drop_common_lines
from lossloom.llm.queries import piece_model_path, training_labels
from lossloom.llm.tokenization import encode
from lossloom.llm.toxicity import drop_toxic
from lossloom.session import open_session
from lossloom.sources.files import require_path_absent
from lossloom.sources.tables import read_table, write_table
from lossloom.workspace import ScratchFolder, job_folder, staged


def _pack_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so result columns cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("original"))


def _replace_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack the original rows with the new text, updating ``n_chars`` where the text changed."""
    original = F.col("original")
    updated = original.withField("text", text)
    schema = rows.schema["original"].dataType
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", F.length(text).cast(schema["n_chars"].dataType)
        )
    output_row = F.when(original["text"].eqNullSafe(text), original).otherwise(updated)
    return rows.select(output_row.alias("row")).select("row.*")


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that reach their language's toxicity threshold. Null text counts as empty."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def without_common_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by ten or more documents, and drop documents left blank as a result."""
    deduped_df = drop_common_lines(_pack_original_row(docs, "doc_id", "text"))
    should_keep = (F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S")
    return _replace_text(deduped_df.filter(should_keep), F.col("kept_text"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per group of exact or near duplicates, and all with no words."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove 13-word benchmark matches from the rest."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _pack_original_row(docs, "doc_id", "text"), benchmark_df
    )
    return _replace_text(flagged_df.filter(~F.col("contaminated")), F.col("clean_text"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``; ``lossless`` flags an exact round trip."""
    # Compare against a hash so the original text does not have to be shuffled.
    hashed_df = docs.withColumn("lossless", F.md5(F.coalesce("text", F.lit(""))))
    encoded_df = encode(hashed_df, piece_model_path(), with_decoded=True)
    is_lossless = F.md5("decoded") == F.col("lossless")
    return encoded_df.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_common_lines),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("sentencepiece", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet after each."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchFolder(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.staged(stage(spark, docs, sf_dir))
        return staged(final_stage(spark, docs, sf_dir), "corpus-tokens")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write its token ids."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    spark = open_session("corpus pipeline")
    require_path_absent(spark, args.output)
    with job_folder(spark):
        write_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
