"""Tests for hard negative mining against brute force and for early termination of the threshold algorithm."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pulselake.llm.hard_negatives import MiningConfig, mine_hard_negatives
from pulselake.llm.threshold_search import SortedLists, ScoreWindow
from tests.builders import make_df, values
from tests.llm.corpus import in_order, with_clashing_columns

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label STRING"


def brute_force(
    rows: list[tuple], anchors: list[tuple], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    def quantize(records: list[tuple]) -> list[tuple]:
        valid = [
            row
            for row in records
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        ]
        return [
            (key, [math.floor(config.scale * x) for x in vec], label)
            for key, vec, label in valid
        ]

    triplets = []
    for anchor, query, anchor_label in quantize(anchors):
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vec)), key, label)
            for key, vec, label in quantize(rows)
        )
        positives = [
            (key, -distance)
            for distance, key, label in ranked
            if label == anchor_label and key != anchor
        ]
        for positive, score in positives[: config.positives]:
            candidates = [
                (key, -distance)
                for distance, key, label in ranked
                if label != anchor_label
            ]
            hits = [
                hit for hit in candidates if 30 * score <= 100 * hit[1] <= 90 * score
            ][: config.negatives]
            triplets += [
                (anchor, positive, rank, key, score, neg_score)
                for rank, (key, neg_score) in enumerate(hits, 1)
            ]
    return in_order(triplets)


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(scale=2, rows_per_block=40, anchors_per_block=4)],
    ids=["whole", "tied blocks"],
)
def test_triplets_match_brute_force(spark, mining):
    rng = np.random.default_rng(3)
    rows = [
        (vec_id, rng.normal(size=6).tolist(), str(rng.choice(list("aaaabbcde"))))
        for vec_id in range(400)
    ]
    rows.append((400, [1.0] * 6, "alone"))
    vectors_df = make_df(spark, COLUMNS, rows)
    result_df = mine_hard_negatives(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), mining
    )
    assert values(result_df) == brute_force(rows, rows[::20], mining) != []


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, [1.0, 0.0], "a"),
        (1, [1.0, 0.0], "a"),
        (2, [1.0], "a"),
        (3, [0.5, 9.0, 1.0], "b"),
        (3, [0.5], "b"),
    ]
    rows += [
        (4, [], "a"),
        (5, [0.0, 0.0], "b"),
        (6, [-1.0, 0.0], "a"),
        (7, [0.5, 0.0], None),
        (None, [0.6], "b"),
    ]
    rows += [
        (8, None, "b"),
        (9, [0.5, None], "b"),
        (10, [math.nan], "b"),
        (11, [0.5, -math.inf], "b"),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, COLUMNS, rows),
        "anchor",
        "window",
        "block",
        "score",
        "candidates",
    )
    assert (
        values(mine_hard_negatives(vectors_df, vectors_df))
        == brute_force(rows, rows)
        != []
    )


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], "a"),
        (1, [100.0], "a"),
        *[(score, [float(score)], "b") for score in (29, 30, 90, 91)],
    ]
    result_df = mine_hard_negatives(
        make_df(spark, COLUMNS, rows),
        make_df(spark, COLUMNS, rows[:1]),
        MiningConfig(scale=1),
    )
    assert values(result_df, "rank", "negative_score") == [(1, 90), (2, 30)]


def test_large_magnitude_vectors_score_exactly_unless_result_overflows_64_bits(spark):
    rows = [(0, [1.0, 1.0, 1 / 256], "a"), (1, [1e13, 0.0, 1 / 256], "a")]
    rows += [(2, [1e300, -1e300, 2e15], "b"), (3, [1e30], "b")]
    vectors_df = make_df(spark, COLUMNS, rows)
    assert (
        values(mine_hard_negatives(vectors_df, vectors_df.filter("vec_id = 0")))
        == brute_force(rows, rows[:1])
        != []
    )
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        mine_hard_negatives(vectors_df, vectors_df.filter("vec_id = 3"))


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(
        make_df(spark, COLUMNS, []), make_df(spark, COLUMNS, [])
    ).isEmpty()


def test_threshold_search_terminates_early():
    vectors = np.floor(np.random.default_rng(5).normal(size=(20_000, 3)) * 256)
    ids = np.arange(len(vectors))
    anchor = np.array([200.0, -90.0, 0.0])
    scores = (vectors @ anchor).astype(int).tolist()
    windows = [ScoreWindow(5), MiningConfig().window(max(scores))]
    assert SortedLists(ids, vectors).fill(anchor, ids >= 0, windows) < len(ids) / 10
    for window in windows:
        hits = [
            (score, vec_id)
            for vec_id, score in enumerate(scores)
            if window.lowest <= score <= window.highest
        ]
        assert (
            window.best
            == sorted(hits, key=lambda hit: (-hit[0], hit[1]))[: window.size]
        )


def test_search_continues_when_threshold_equals_kth_score():
    ids = np.random.default_rng(0).permutation(500)
    window = ScoreWindow(2)
    SortedLists(ids, np.ones((500, 2))).fill(np.array([1.0, 2.0]), ids >= 0, [window])
    assert window.best == [(3, 0), (3, 1)]
