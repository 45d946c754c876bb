"""Test chunked encoding and decoding against SentencePiece applied to whole texts."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lossloom.errors import InputError
from lossloom.llm.piece_model import WHITESPACE_MARKER, PieceModel, loaded
from lossloom.llm.queries import piece_model_path
from lossloom.llm.tokenization import decode, encode
from lossloom.operators.small_tables import create_small_table
from lossloom.workspace import checkpoint_rows
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    get_physical_plan,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def serialized() -> bytes:
    return Path(piece_model_path()).read_bytes()


@pytest.fixture(scope="module")
def library(serialized) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized)


@pytest.mark.parametrize("table_bytes", [1 << 20, 600, 0])
def test_ids_and_decoded_text_match_sentencepiece_for_any_table_size(
    spark, library, table_bytes
):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " " * 17,
        WHITESPACE_MARKER,
        "\n",
        "\r",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "漢",
        "12",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 20)) for i in range(400)]
    rows = with_edge_case_rows([generate_text(1, 500, 50), *texts])
    id_lists = [library.encode(text or "") for _, text in rows]
    expected = [
        (row[0], ids, len(ids), library.decode(ids) or "")
        for row, ids in zip(rows, id_lists)
    ]
    result_df = encode(
        documents(spark, rows),
        piece_model_path(),
        with_decoded=True,
        table_bytes=table_bytes,
    )
    assert_same_rows(result_df.select("doc_id", "ids", "n_tokens", "decoded"), expected)


def test_rare_chunk_join_excludes_text_column(spark, library):
    # The table holds over 57,344 chunks, so some codes fall in the Unicode surrogate range.
    rows = [(i, " ".join(map(str, range(i, 90_000, 9)))) for i in range(9)]
    rows.append((9, " ".join(f"{'rare' * 9}{i}" for i in range(9000))))
    checkpointed_df = checkpoint_rows(documents(spark, rows))
    result_df = encode(checkpointed_df, piece_model_path(), table_bytes=3 << 20).select(
        "doc_id", "ids"
    )
    assert_same_rows(
        result_df, [(doc_id, library.encode(text)) for doc_id, text in rows]
    )
    post_join_plan, _ = get_physical_plan(result_df).split("SortMergeJoin", 1)
    assert not re.search(r"\btext#", post_join_plan)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([28705, 31999]), max_size=6)
    )
)
@example([[0, 197, 1, 131]])
def test_decoding_arbitrary_ids_matches_sentencepiece(serialized, library, id_lists):
    decoded = loaded(serialized).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [library.decode(ids) or "" for ids in id_lists]


def test_invalid_ids_decode_to_null(spark, library):
    id_lists = [library.encode("Grüße"), [], None, [5, None], [-1], [32_000]]
    result_df = decode(
        create_small_table(spark, enumerate(id_lists), "row int, ids array<long>"),
        piece_model_path(),
    )
    assert_same_rows(
        result_df.select("row", "decoded"),
        enumerate(["Grüße", "", None, None, None, None]),
    )


def test_rejects_model_with_pieces_spanning_words(serialized):
    # One piece is deliberately corrupted for this test.
    corrupted = serialized.replace(
        f"{WHITESPACE_MARKER}which".encode(), f"wh{WHITESPACE_MARKER}ich".encode(), 1
    )
    with pytest.raises(InputError, match="span words"):
        PieceModel(corrupted)


def test_empty_table(spark):
    assert (
        decode(
            encode(documents(spark, []), piece_model_path()), piece_model_path()
        ).collect()
        == []
    )
