"""Test the convolutional toxicity classifier's gradients, held-out accuracy and thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossloom.llm import text_network
from lossloom.llm.examples import SampleLimits, stratified_sample, clean_labels
from lossloom.llm.text_network import Examples, NetworkSettings, TextNetwork
from lossloom.llm.toxicity import (
    HashedWords,
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
)
from lossloom.operators.small_tables import create_small_table
from lossloom.workspace import ScratchFolder
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, toxic int")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = TextNetwork(NetworkSettings(dimensions=3, filters=2), rng.random(9))
    network.embeddings = network.embeddings.astype(float)
    network.filters = network.filters.astype(float) / 3
    network.filter_biases += 0.1
    texts = [rng.integers(1, 9, size) for size in (0, 1, 7)]
    labels = np.array([0, 1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).sum()

    per_word_zeros = [np.zeros(len(text)) for text in texts]
    dense_grads, row_indices, row_grads = network.gradients(
        Examples(texts, per_word_zeros, labels, np.ones(3))
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    parameters = [*network.dense_parameters(), network.embeddings[1:]]
    for parameter, gradient in zip(parameters, [*dense_grads, embedding_grads[1:]]):
        for index in np.ndindex(parameter.shape):
            loss_before = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_chunked_scores_match_unchunked_scores(monkeypatch):
    rng = np.random.default_rng(2)
    network = TextNetwork(NetworkSettings(), rng.random(500) / 3)
    texts = [rng.integers(0, 500, size) for size in (0, 1, 15, 16, 17, 18, 32, 33, 200)]
    unchunked_scores = network.probabilities(texts)
    monkeypatch.setattr(text_network, "STRETCH_WORDS", 16)
    assert network.probabilities(texts) == pytest.approx(unchunked_scores, rel=1e-5)


def test_detects_learned_words_and_phrases_at_any_position(spark):
    # Synthetic toxic terms: one word, and a phrase that is non-toxic in reverse order.
    inserts = ["Grobnik!", "sour turnip", "turnip sour", "turnip", "sour", ""]
    texts = [
        f"{generate_text(i, i % 30, 300)} {inserts[i % 6]} {generate_text(~i, 9, 300)}"
        for i in range(2400)
    ]
    rows = [
        *enumerate(texts),
        (3000, f"{generate_text(1, 60_000, 300)} grobnik"),
        (3005, generate_text(1, 60_000, 300)),
    ]
    labels_df = make_labels_df(
        spark, [(i, int(i % 6 < 2)) for i in range(1800)] + [(None, 1), (2, None)]
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    scores = dict(
        model.score(documents(spark, rows[1800:])).select("doc_id", "score").collect()
    )
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 6 < 2) for doc_id, score in scores.items()]
        )
        >= 0.98
    )
    assert scores[3000] > 0.5 > scores[3005]

    edge_case_rows = with_edge_case_rows(texts[:4])
    result_rows = (
        model.score(documents(spark, edge_case_rows)).select("text", "score").collect()
    )
    assert len(result_rows) == len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in result_rows
    )
    assert dict(result_rows)[None] == dict(result_rows)[""] < 0.5


def test_distinguishes_single_from_repeated_word_occurrences(spark):
    # A synthetic word that is labelled toxic only when it occurs repeatedly.
    def make_text(doc_id: int) -> str:
        return " grobnik ".join(
            generate_text(9 * doc_id + part, 12, 300)
            for part in range((1, 2, 4)[doc_id % 3])
        )

    rows = [(i, make_text(i)) for i in range(600)]
    labels_df = make_labels_df(spark, [(i, int(i % 3 == 2)) for i in range(300)])
    scored_df = fit_toxicity(documents(spark, rows), labels_df).score(
        documents(spark, rows[300:])
    )
    assert_same_rows(
        scored_df.select("doc_id", F.col("score") >= 0.5),
        [(doc_id, doc_id % 3 == 2) for doc_id, _ in rows[300:]],
    )


@pytest.mark.parametrize("size", [5000, 70_000])
def test_words_shared_by_two_labelled_texts_get_unique_embedding_rows(spark, size):
    known_text, unknown_text = (
        " ".join(f"{prefix}{i}" for i in range(size)) for prefix in "wx"
    )
    documents_df = documents(
        spark, [(1, f"{known_text} first"), (2, f"{known_text} second")]
    )
    model = fit_toxicity(
        documents_df,
        make_labels_df(spark, [(1, 0), (2, 0)]),
        settings=NetworkSettings(min_steps=1),
    )
    known_ids, unknown_ids = model.words.encode(
        [known_text.encode(), unknown_text.encode()]
    )
    assert len(set(known_ids.tolist()) - {0}) == size
    assert not unknown_ids.any()


def test_hash_collisions_in_last_slot_preserve_row_indices():
    word_hashes = np.array([63, -1, 127, -65, 0])
    vocabulary = HashedWords.from_forms(word_hashes, 64)
    assert vocabulary.rows_of(np.array([word_hashes, word_hashes + 640])).tolist() == [
        [1, 2, 3, 4, 5],
        [0] * 5,
    ]


def test_predicts_non_toxic_without_labels(spark):
    model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "some words")])).first().score < 0.5


def test_calibrates_thresholds_per_language(spark):
    class_scores = {
        "low": (0.1, 0.25),
        "high": (0.75, 0.9),
        None: (0.2, 1.0),
        "rare": (0.1, 0.2),
    }
    cases = [
        (lang, toxic)
        for lang in class_scores
        for toxic in [0, 1] * (2 if lang == "rare" else 30)
    ]
    rows = [
        (doc_id, lang, class_scores[lang][toxic])
        for doc_id, (lang, toxic) in enumerate(cases)
    ]
    scored_df = create_small_table(
        spark, rows, "doc_id long, lang string, score double"
    )
    thresholds = calibrate_thresholds(
        scored_df, make_labels_df(spark, enumerate(toxic for _, toxic in cases))
    )
    flag_counts_df = (
        flag_toxic(scored_df, thresholds)
        .groupBy("lang", "threshold")
        .agg(F.count_if("flagged"))
    )
    assert_same_rows(
        flag_counts_df,
        [("low", 0.25, 30), ("high", 0.751, 30), (None, 0.5, 30), ("rare", 0.5, 0)],
    )


@pytest.mark.parametrize("bound", [SampleLimits(100, 10**6), SampleLimits(100, 2000)])
def test_stratified_sample_respects_limits_and_retains_minority_class(spark, bound):
    rows = [(i, generate_text(i, 10)) for i in range(2000)]
    labels_df = make_labels_df(spark, [(i, int(i < 20)) for i in range(2000)])
    with ScratchFolder(spark, "test") as scratch:
        valid_labels_df = clean_labels(labels_df, F.col("toxic"), "doc_id")
        sample_df = stratified_sample(
            documents(spark, rows * 2),
            valid_labels_df,
            bound,
            "doc_id",
            "text",
            scratch,
        )
        sampled_rows = sample_df.collect()
    assert 20 < len(sampled_rows) <= bound.documents
    assert sum(len(row.text) for row in sampled_rows) <= bound.text_bytes
    assert {(row.label, row.weight) for row in sampled_rows} == {(0, 39.6), (1, 1.0)}
