"""Tests that winnowing matches the algorithm's definition and meets its guarantees."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulselake.llm import winnowing
from pulselake.llm.hashing import RollingHash, code_points
from pulselake.llm.winnowing import WinnowingConfig, rightmost_minima, with_fingerprints
from tests.builders import make_df, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    in_order,
    reference_hash,
    make_text,
    with_clashing_columns,
)


@given(st.lists(st.integers(0, 4), min_size=9, max_size=60), st.integers(1, 9))
def test_selects_rightmost_minimum_of_each_window(hashes, window_size):
    windows = [
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    ]
    expected = sorted(
        {min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows}
    )
    assert (
        rightmost_minima(np.array(hashes, np.uint64) << 32, window_size).tolist()
        == expected
    )


@given(st.text(min_size=4))
def test_rolling_hash_matches_hashing_each_ngram_separately(text):
    expected = [
        RollingHash(code_points(text[pos : pos + 4])).grams(4)[0]
        for pos in range(len(text) - 3)
    ]
    assert RollingHash(code_points(text)).grams(4).tolist() == expected


@given(st.text(min_size=11, max_size=11), st.lists(st.text(), min_size=4, max_size=4))
def test_detects_shared_substring_at_guarantee_threshold(substring, padding):
    select = WinnowingConfig(gram=5, window=7).select
    assert set(select(padding[0] + substring + padding[1])[0]) & set(
        select(padding[2] + substring + padding[3])[0]
    )


def test_selects_about_two_hashes_per_window_with_bounded_gaps():
    _, positions = WinnowingConfig().select(LONG_TEXT)
    assert len(positions) / len(LONG_TEXT) == pytest.approx(2 / 50, rel=0.03)
    assert np.diff([0, *positions, len(LONG_TEXT) - 16]).max() <= 49


def test_jaccard_similarity_and_match_positions_reflect_overlap(spark):
    text = make_text(0, 800)
    other_texts = [
        text,
        "\N{TEST TUBE}" + text[: len(text) // 2],
        make_text(1, 800, "de"),
        None,
    ]
    pairs_df = make_df(
        spark,
        "n INT, a STRING, b STRING",
        [*[(n, text, b) for n, b in enumerate(other_texts)], (4, "", None)],
    )
    fingerprints_df = with_fingerprints(pairs_df, {"a": "one", "b": "other"})
    left = F.col("one")
    right = F.col("other")
    actual = values(
        fingerprints_df.select(
            "n",
            winnowing.jaccard_similarity(left, right),
            winnowing.matches(left, right),
        )
    )
    assert [similarity for _, similarity, _ in actual] == pytest.approx(
        [1, 0.5, 0, 0, 1], abs=0.05
    )
    assert {match["other_position"] - match["position"] for match in actual[1][2]} == {
        1
    }


def test_fingerprints_match_reference_implementation(spark):
    def compute_fingerprint(text: str) -> str:
        hashes = [
            reference_hash(text[pos : pos + 16])
            for pos in range(max(len(text) - 15, 1))
        ]
        windows = [
            range(start, min(start + 49, len(hashes)))
            for start in range(max(len(hashes) - 48, 1))
        ]
        selected_positions = {
            min(window, key=lambda pos: (hashes[pos] >> 32, -pos)) for window in windows
        }
        return ",".join(f"{pos}:{hashes[pos]:X}" for pos in sorted(selected_positions))

    texts = [
        make_text(1, 500),
        make_text(2, 6, "de"),
        "short",
        "ab" * 100,
        "東京 \N{TEST TUBE}" * 30,
    ]
    result_df = with_fingerprints(documents(spark, texts)).select(
        "doc_id", winnowing.format_fingerprint(F.col("fingerprint"))
    )
    assert values(result_df) == list(enumerate(map(compute_fingerprint, texts)))


def test_computes_fingerprints_for_edge_case_rows(spark):
    result_df = with_fingerprints(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS), "fingerprint")
    )
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        hashes, positions = WinnowingConfig().select(text or "")
        expected.append(
            (
                doc_id,
                ",".join(
                    f"{pos}:{value:X}"
                    for pos, value in zip(positions, hashes.view(np.uint64))
                ),
            )
        )
    assert values(
        result_df.select("doc_id", winnowing.format_fingerprint(F.col("fingerprint")))
    ) == in_order(expected)
    assert values(
        result_df.filter("doc_id IN (1, 2, 3)"), "size(fingerprint.hashes)"
    ) == [0, 0, 1]
    assert_clashing_columns_kept(result_df)
    assert with_fingerprints(documents(spark, [])).collect() == []
