"""Tests that chunk boundaries do not affect results and that peak memory stays a small multiple of the text size."""

import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import stretches
from pulselake.llm.language_id import count_ngrams
from pulselake.llm.minhash import shingle_hashes
from pulselake.llm.text_cnn import CnnConfig, TextCnn
from pulselake.llm.winnowing import WinnowingConfig
from tests.llm.corpus import LONG_TEXT

CNN_MODEL = TextCnn(CnnConfig(buckets=64, steps=5)).fit(
    ["a b ab", "ba é a", "b b 東", "aa σ"], [0, 1, 0, 1]
)
KERNELS = {
    "toxicity": lambda texts: [CNN_MODEL.probabilities(texts)],
    "fingerprints": lambda texts: [
        array
        for text in texts
        for array in WinnowingConfig(gram=3, window=8).select(text)
    ],
    "n-grams": lambda texts: [array for text in texts for array in count_ngrams(text)],
    "shingles": lambda texts: shingle_hashes(texts, 3),
}


@pytest.mark.parametrize("kernel", KERNELS.values(), ids=KERNELS)
@settings(deadline=None)
@given(
    texts=st.lists(st.text("abAéΣİ東 \n.", max_size=60), min_size=1, max_size=4),
    length=st.integers(1, 9),
)
def test_results_are_independent_of_chunk_length(kernel, texts, length):
    unchunked = kernel(texts)
    with patch.object(stretches, "LENGTH", length):
        for actual, expected in zip(kernel(texts), unchunked, strict=True):
            is_float = expected.dtype.kind == "f"
            assert actual.tolist() == (
                pytest.approx(expected, abs=1e-6) if is_float else expected.tolist()
            )


@pytest.mark.parametrize("kernel", KERNELS.values(), ids=KERNELS)
def test_peak_memory_per_character_is_bounded_for_long_text(kernel):
    text = LONG_TEXT * 4
    tracemalloc.start()
    try:
        kernel([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * len(text)
