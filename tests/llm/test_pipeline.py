"""Tests that the corpus pipeline removes injected bad data and leaves the rest unchanged."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lossloom.llm.decontamination import find_contamination
from lossloom.llm.queries import piece_model_path
from lossloom.llm.tokenization import decode
from lossloom.operators.small_tables import create_small_table
from lossloom.workspace import staged
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    documents,
    apply_random_edits,
    generate_text,
)

BENCHMARK_ITEM = generate_text(1, 30)
CLEAN_DOCS = {i: generate_text(100 + i, 80, 400) for i in range(200)}
# "grobnik" is an invented placeholder for a toxic term.
TOXIC_DOCS = {i: f"{generate_text(100 + i, 80, 400)} grobnik" for i in range(200, 260)}
BANNER_DOCS = {i: f"Accept cookies\n{generate_text(i, 40)}" for i in range(400, 410)}
DUPLICATE_DOCS = {
    500: CLEAN_DOCS[5],
    501: apply_random_edits(CLEAN_DOCS[6], 1, 1),
    502: f"Accept cookies\n{CLEAN_DOCS[7]}",
}
CONTAMINATED_DOCS = {
    600: f"{generate_text(2, 50)} {BENCHMARK_ITEM}",
    601: f"{generate_text(3, 900)} {BENCHMARK_ITEM}",
}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS, 700))


def write_tables(spark, folder, rows) -> str:
    extra_columns = {
        "lang": F.when(F.col("doc_id") % 2 == 0, "en"),
        "n_chars": F.length("text").cast("long"),
    }
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
        if doc_id % 4
    ]
    tables = {
        "documents": documents(spark, rows).withColumns(extra_columns),
        "labels": create_small_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_table(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    rows = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | BANNER_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | EDGE_CASE_DOCS
        ).items(),
        (9, CLEAN_DOCS[9]),
        (410, "accept cookies\n "),
        (None, "no id"),
    ]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    results = {"input": (docs_df := spark.read.parquet(f"{folder}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = staged(stage(spark, docs_df, folder), name)
    return results


def test_each_stage_drops_expected_documents(outputs):
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in outputs.values()
    ]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [
        set(TOXIC_DOCS),
        {410},
        {*DUPLICATE_DOCS, 700 + EDGE_CASE_TEXTS.index("ONE")},
        {600},
        set(),
    ]
    assert outputs["jaccard_join"].filter("doc_id = 9").count() == 1


def test_removes_only_injected_text_and_preserves_schema(outputs):
    *cleaning_dfs, _ = outputs.values()
    assert all(df.dtypes == outputs["input"].dtypes for df in cleaning_dfs)
    expected = (
        CLEAN_DOCS
        | EDGE_CASE_DOCS
        | {doc_id: generate_text(doc_id, 40) for doc_id in BANNER_DOCS}
        | {601: f"{generate_text(3, 900)} "}
    )
    for row in cleaning_dfs[-1].filter("doc_id IS NOT NULL").collect():
        assert row.text == expected[row.doc_id]
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert row.score == row.kept_text == row.clean_text == row.original == "extra"


def test_tokens_decode_to_cleaned_texts(outputs):
    decoded_df = decode(outputs["sentencepiece"], piece_model_path()).filter("lossless")
    cleaned_df = outputs["decontamination"].select(
        "doc_id", F.coalesce("text", F.lit(""))
    )
    assert dict(decoded_df.select("doc_id", "decoded").collect()) == dict(
        cleaned_df.collect()
    )


def test_sharded_decontamination_matches_unsharded(spark, tmp_path, monkeypatch):
    items = [(i, generate_text(i, 30)) for i in range(4)]
    benchmark_df = create_small_table(spark, items, "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_text = f"{generate_text(9, 900)} "
    ids = [1, 1, None, 2]
    rows_with_hits = [
        (doc_id, clean_text + item) for doc_id, (_, item) in zip(ids, items)
    ]
    clean_rows = [(1, CLEAN_DOCS[1]), (1, CLEAN_DOCS[1]), (None, None)]
    docs_df = documents(spark, [*items, *rows_with_hits, *clean_rows])

    unsharded_df = corpus_pipeline.without_benchmark_text(spark, docs_df, str(tmp_path))
    find_contamination_sharded = partial(find_contamination, automaton_bytes=300)
    monkeypatch.setattr(
        corpus_pipeline, "find_contamination", find_contamination_sharded
    )
    sharded_df = corpus_pipeline.without_benchmark_text(spark, docs_df, str(tmp_path))

    assert sharded_df.dtypes == docs_df.dtypes
    assert_same_rows(sharded_df, unsharded_df.collect())
    assert_same_rows(
        sharded_df.select("doc_id", "text"),
        [(doc_id, clean_text) for doc_id in ids] + clean_rows,
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
