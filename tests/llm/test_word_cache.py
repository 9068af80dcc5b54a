"""Tests that the word cache returns the same results as its encoder at any cache size."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pulselake.llm.word_cache import WordCache

SPLIT_BEFORE_SPACES = np.tile(np.arange(256) != ord(" "), (256, 1))
TEXTS = st.lists(
    st.sampled_from([b" ", b"a", b"b", b"\x00", b"\xff", b"x" * 7, b"x" * 21]),
    max_size=30,
).map(b"".join)


@given(st.lists(st.lists(TEXTS, min_size=1)), st.sampled_from([1, 3, 1000]))
def test_texts_round_trip_with_slot_collisions_and_full_cache(batches, num_slots):
    cache = WordCache(list, SPLIT_BEFORE_SPACES, num_slots)
    for texts in batches:
        assert [bytes(ids.tolist()) for ids in cache.encode(texts)] == texts


def test_short_words_are_cached_and_long_words_bypass_cache():
    encoder_calls, long_word = [], b" " + b"x" * 23
    cache = WordCache(
        lambda word: encoder_calls.append(word) or [], SPLIT_BEFORE_SPACES
    )
    for _ in range(2):
        cache.encode([b" a b a", b" b" + long_word])
    assert sorted(encoder_calls) == [b" a", b" b", long_word, long_word]
