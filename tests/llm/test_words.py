"""Test word splitting and hashing."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lossloom.llm.words import PUNCTUATION, Words
from tests.llm import brute_force

TEXTS = st.lists(st.text("aAbé漢1 \n\t\0._", max_size=40), max_size=6)


def decode_words_per_text(words: Words) -> list[list[str]]:
    text_slices = map(slice, words.offsets[:-1], words.offsets[1:])
    return [
        [word.decode() for word in words.spelled(text_slice)]
        for text_slice in text_slices
    ]


@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    encoded = [text.encode() for text in texts]
    assert decode_words_per_text(Words(encoded)) == list(
        map(brute_force.spaced_words, texts)
    )
    assert decode_words_per_text(Words(encoded, PUNCTUATION, True)) == list(
        map(brute_force.plain_words, texts)
    )


@given(st.lists(st.text("a\0", min_size=1, max_size=30), min_size=2, max_size=30))
def test_word_and_ngram_hashes_are_consistent_and_do_not_collide(tokens):
    words = Words([" ".join(tokens).encode()] * 2)
    assert (
        len(set(zip(tokens * 2, words.hashes)))
        == len(set(words.hashes))
        == len(set(tokens))
    )
    bigrams = brute_force.ngrams(tokens * 2, 2)
    hashes = words.run_hashes(np.arange(len(words) - 1), 2)
    assert len(set(zip(bigrams, hashes))) == len(set(hashes)) == len(set(bigrams))
