"""Tests for phrase counts and collocations against a pure Python reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pulselake.llm import collocations
from pulselake.llm.collocations import mine_collocations, get_top_collocations
from pulselake.llm.phrase_counts import ShardingConfig, count_phrases
from pulselake.llm.phrase_shards import iter_shards
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    make_text,
    with_clashing_columns,
)

COLUMNS = ("lang", "phrase", "a", "cut", "l", "r", "n", "score")
# Produces a few dozen range partitions, merged in three rounds.
SMALL_SHARDS = ShardingConfig(shard_bytes=1500, fan_out=4, sample_bytes=5000)


def make_random_documents(count: int) -> list[tuple]:
    rng = random.Random(1)
    parts = [
        "of the",
        "New York",
        "new  york\tcity",
        "A",
        "a a a",
        "É",
        "é",
        "x\xa0y",
        "?!",
        *".,\n\r\x0b",
    ]
    parts.append("all rights reserved by the authors")
    texts = [" ".join(rng.choices(parts, k=40)) for _ in range(count)]
    return [
        (doc_id, text, rng.choice(["en", "en", "of", None, "und"]))
        for doc_id, text in enumerate(texts)
    ]


def reference_counts(rows: list[tuple], max_words: int = 5) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start:stop])
                    for stop in stops
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, absorbed_percent: int = 100
) -> list[tuple]:
    counts, result = reference_counts(rows), []
    frequent = {
        (path[0], " ".join(path[1:])): a
        for path, a in counts.items()
        if len(path) > 2 and a >= min_count
    }
    for (lang, phrase), a in frequent.items():
        others = {
            text: f
            for (other_lang, text), f in frequent.items()
            if other_lang == lang and text != phrase
        }
        if all(
            100 * f < absorbed_percent * a
            for text, f in others.items()
            if f" {phrase} " in f" {text} "
        ):
            words, n = phrase.split(" "), counts[lang,]
            splits = [
                (i, counts[lang, *words[:i]], counts[lang, *words[i:]])
                for i in range(1, len(words))
            ]
            score, *weakest_split = min(
                (1000 * a * n // (left * right), i, left, right)
                for i, left, right in splits
            )
            result.append((lang, phrase, a, *weakest_split, n, score))
    return in_order(result)


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), SMALL_SHARDS], ids=["one range", "three rounds"]
)
def test_counts_are_independent_of_sharding(spark, sharding):
    rows = [*make_random_documents(150), (None, " ".join(["a", "b", "c"] * 2000), "")]
    counts = count_phrases(documents(spark, rows).repartition(7), 5, 3, sharding)
    expected = {
        path: count for path, count in reference_counts(rows).items() if count >= 3
    }
    assert [(tuple(path), count) for path, count in values(counts.listed())] == sorted(
        expected.items()
    )

    paths = [
        ["en"],
        ["en", "of", "the"],
        ["en", "of", "the"],
        ["en", "unseen"],
        ["fr"],
        [],
        None,
        ["en", None],
    ]
    result_df = counts.look_up(
        make_df(spark, "path ARRAY<STRING>", [(path,) for path in paths])
    )
    assert values(result_df) == [(path, expected[tuple(path)]) for path in paths[:2]]


@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_match_brute_force(spark, percent):
    rows = make_random_documents(150)
    result_df = mine_collocations(
        documents(spark, rows), least=8, absorbed_percent=percent, sharding=SMALL_SHARDS
    )
    assert values(result_df, *COLUMNS) == reference_collocations(rows, 8, percent) != []


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS), "path", "a", "part", "score"
    )
    result_df = mine_collocations(
        docs_df, least=60, sharding=ShardingConfig(shard_bytes=200_000)
    )
    assert (
        values(result_df, *COLUMNS) == reference_collocations(EDGE_CASE_ROWS, 60) != []
    )


@pytest.mark.parametrize("texts", [[], [None, "", ". ,"], ["rare words"]], ids=str)
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    assert get_top_collocations(mine_collocations(documents(spark, texts)), 5).isEmpty()


def test_breaks_ties_by_first_split_then_frequency_and_byte_order(spark):
    texts = ["x y z. \uffff b. \U00010000 c. d e. d e. d. d. e. e"] * 2
    result_df = get_top_collocations(
        mine_collocations(documents(spark, texts), least=2), 3
    )
    assert values(result_df, "rank", "phrase", "cut") == [
        (1, "x y z", 1),
        (2, "\uffff b", 1),
        (3, "\U00010000 c", 1),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    a = 10**13 + 1
    n = 10**15 + 7
    left = 10**14 + 3
    right = 10**14 + 9
    counts_df = make_df(
        spark,
        "a BIGINT, n BIGINT, l BIGINT, r BIGINT",
        [(a, n, left, right), (a, n, a, n + 1)],
    )
    assert values(counts_df, collocations._SCORE_EXPR) == sorted(
        [1000 * a * n // (left * right), 999]
    )


def test_hot_prefix_does_not_skew_range_partitions(spark):
    texts = [
        " ".join(f"of the {word}" for word in make_text(seed, 100).split())
        for seed in range(300)
    ]
    ranges = count_phrases(
        documents(spark, texts), 5, 100, ShardingConfig(20_000, sample_bytes=50_000)
    ).ranges.value
    (windows,) = iter_shards(
        [pa.record_batch({"lang": ["und"] * len(texts), "text": texts})], 5, 10**7
    )
    partition_sizes = np.bincount(ranges.deal(windows)[1])
    assert (
        len(partition_sizes) > 15 and partition_sizes.max() < 2 * partition_sizes.mean()
    )
