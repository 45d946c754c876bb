"""Test category indexing and feature vector encoding."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import SparseVector

from lossloom.errors import InputError
from lossloom.learning.encoder import FeatureEncoder
from lossloom.operators import indexing
from lossloom.operators.indexing import CategoryIndex
from lossloom.operators.small_tables import create_small_table
from lossloom.queries import encoding
from tests.compare import assert_rows_equal

COLUMNS = ["cat1", "cat2", "cat116"]


def test_orders_values_by_descending_frequency_then_alphabetically(spark):
    index = CategoryIndex.fit(
        create_small_table(spark, zip("bacc"), "cat1 string"), ["cat1"]
    )
    assert index.vocabularies["cat1"].values == ["c", "a", "b"]


@pytest.mark.parametrize("inline_values", [2, 500])
def test_indexes_match_mllib(narrow_train, narrow_test, monkeypatch, inline_values):
    monkeypatch.setattr(indexing, "INLINE_VALUES", inline_values)
    output_cols = [f"idx_{name}" for name in COLUMNS]
    indexer = StringIndexer(
        inputCols=COLUMNS, outputCols=output_cols, handleInvalid="keep"
    )
    expected_df = (
        indexer.fit(narrow_train).transform(narrow_test).select("id", *output_cols)
    )
    indexed_df = CategoryIndex.fit(narrow_train, COLUMNS).apply(narrow_test)
    assert_rows_equal(indexed_df.select("id", *output_cols), expected_df.collect())


def test_high_cardinality_or_long_values_are_not_inlined(spark):
    df = spark.range(300).selectExpr(
        "string(id) many", "repeat('x', int(id = 0) * 300000) long"
    )
    index = CategoryIndex.fit(df, df.columns)
    assert [vocabulary.values for vocabulary in index.vocabularies.values()] == [
        None,
        None,
    ]
    assert index.sizes == [300, 2]


@pytest.mark.parametrize("value", [None, "unseen"])
def test_strict_encoding_error_includes_column_name(spark, value):
    schema = "id int, cat1 string, cat2 string"
    train_df = create_small_table(spark, [(1, "a", "b")], schema)
    index = CategoryIndex.fit(train_df, ["cat1", "cat2"])
    assert_rows_equal(
        index.coverage(train_df, ["id"], strict=True), [(1, [0, 0], 0, 0)]
    )
    with pytest.raises(PySparkException, match="column cat2"):
        index.coverage(
            create_small_table(spark, [(2, "a", value)], schema), ["id"], strict=True
        ).collect()


def test_indexed_claims_can_be_queried_by_column(spark, odd_tables):
    expected_df = encoding.category_index_apply(spark, odd_tables).selectExpr(
        "id", "indexes[2]"
    )
    assert_rows_equal(
        spark.sql("SELECT id, idx_cat3 FROM indexed_claims"), expected_df.collect()
    )


def test_high_cardinality_encoder_save_load_round_trip(
    spark, narrow_train, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexing, "INLINE_VALUES", 30)
    encoder = FeatureEncoder.fit(narrow_train, ["cat3", "cat4", "cat116", "cont2"])
    encoder.save(spark, str(tmp_path))
    loaded = FeatureEncoder.load(spark, str(tmp_path))
    before, after = (
        dict(enc.encode(narrow_train, ["id"]).collect()) for enc in (encoder, loaded)
    )
    assert loaded.index.wide_table is not None and before == after


def test_encoder_requires_feature_columns(narrow_train):
    with pytest.raises(InputError, match="no feature columns"):
        FeatureEncoder.fit(narrow_train, [])


def test_rejects_string_column_as_numeric_feature(narrow_train):
    with pytest.raises(InputError, match="text columns.*: region"):
        FeatureEncoder.fit(narrow_train.withColumnRenamed("cat1", "region"), ["region"])


def test_one_hot_vectors_are_sparse(spark):
    df = spark.range(42).selectExpr(
        "id", "string(id) cat1", "string(null) cat2", "0.5D cont1"
    )
    encoder = FeatureEncoder.fit(
        df.filter("id BETWEEN 10 AND 40"), ["cat1", "cat2", "cont1"]
    )
    vectors = dict(replace(encoder, one_hot=True).encode(df, ["id"]).collect())
    assert all(isinstance(vector, SparseVector) for vector in vectors.values())
    assert vectors[12] == SparseVector(32, {2: 1, 31: 0.5})
    assert vectors[41] == SparseVector(32, {31: 0.5})
