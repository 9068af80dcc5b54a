"""Tests for near-duplicate detection against brute force and for the MinHash LSH miss rate."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulselake.llm import near_links
from pulselake.llm.minhash import (
    SimilarityConfig,
    TensoredBands,
    shingle_hashes,
    shingles,
)
from pulselake.llm.near_duplicates import drop_near_duplicates, with_components
from tests.builders import values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    make_text,
    with_clashing_columns,
    words,
)


def brute_force(texts: list[str], threshold_percent: int) -> list[tuple]:
    sets, components = [shingles(text, 5) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= threshold_percent * len(
            sets[i] | sets[j]
        ):
            min_id, max_id = sorted([components[i], components[j]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(sets[doc_id]), component)
        for doc_id, component in enumerate(components)
    ]


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_shingles_lowercase_only_ascii_and_short_text_yields_one_shingle():
    assert shingles("A\tÉ\x0bb\xa0c", 5) == {(b"a", "É".encode(), "b\xa0c".encode())}
    assert (len(shingles("a b c d e a b c d e", 5)), shingles(" \n", 5)) == (5, set())


@given(st.lists(st.text("abÉ \n\x00", max_size=40), min_size=1))
def test_hashes_map_one_to_one_to_shingles(texts):
    hash_sets = [set(hashes.tolist()) for hashes in shingle_hashes(texts, 3)]
    sets = [shingles(text, 3) for text in texts]
    assert [len(hashes & hash_sets[0]) for hashes in hash_sets] == [
        len(shingle_set & sets[0]) for shingle_set in sets
    ]
    assert [*map(len, hash_sets)] == [*map(len, sets)]


def test_empirical_miss_rate_matches_theoretical_rate():
    bands = TensoredBands(halves=6, hashes_per_half=4)
    hashes = np.random.default_rng(0).integers(2**64, size=(4000, 100), dtype=np.uint64)
    match_counts = (
        bands.half_keys([*hashes[:, :90]]) == bands.half_keys([*hashes[:, 10:]])
    ).sum(axis=1)
    assert np.mean(match_counts < 2) == pytest.approx(bands.miss_rate(0.8), abs=0.02)


def test_80_minhashes_produce_190_lsh_tables(spark):
    bands = SimilarityConfig(0.85).bands
    keys_df = spark.range(1).select(
        F.explode(bands.table_keys(F.sequence(F.lit(1), F.lit(bands.halves))))
    )
    assert (bands.halves * bands.hashes_per_half, len(set(values(keys_df)))) == (
        80,
        190,
    )


@pytest.mark.parametrize(("percent", "shingles_per_block"), [(85, 100_000), (80, 700)])
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, percent, shingles_per_block
):
    rng = random.Random(percent)
    texts = [make_text(seed, 50) for seed in range(20)]
    # Build each cluster by mutating earlier versions, so edits often coincide.
    for cluster_id, size in enumerate([150, 20, 5, 2]):
        versions = [words(("family", cluster_id), 110)]
        for _ in range(size):
            edited = list(rng.choice(versions))
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(len(edited))] = rng.choice(["x", "y", "X"])
            versions.append(edited[: len(edited) - rng.choice([0, 0, 0, 4])])
        texts += map(" ".join, versions)
    texts += [numbered_words("chain", 5 * step, 5 * step + 104) for step in range(25)]
    # Borderline pairs that share 85 and 84 of 100 shingles.
    texts += [
        numbered_words(prefix, 0, stop)
        for prefix, stop in (("at", 104), ("at", 89), ("low", 104), ("low", 88))
    ]
    texts += ["Two words", "two\nWORDS", "two words more", ""]
    rng.shuffle(texts)

    config = SimilarityConfig(percent / 100, shingles_per_block=shingles_per_block)
    result_df = with_components(documents(spark, texts).repartition(5), config)
    assert values(result_df, "doc_id", "n_shingles", "component_id") == brute_force(
        texts, percent
    )


@pytest.mark.parametrize("cells", [20, 2**22])
def test_matrix_products_compute_shingle_intersection_sizes(monkeypatch, cells):
    monkeypatch.setattr(near_links, "_CELLS_PER_MATRIX", cells)
    texts = [
        numbered_words("w", start, stop)
        for start, stop in [(0, 30), (10, 50), (90, 92), (0, 30), (20, 70)]
    ]
    sets = [shingles(text, 5) for text in texts]
    sizes, overlaps = near_links._compute_overlap_sizes(
        texts, np.arange(3), np.arange(3, 5), 5
    )
    assert sizes.tolist() == [*map(len, sets)]
    assert overlaps.tolist() == [
        [len(left & right) for right in sets[3:]] for left in sets[:3]
    ]


def test_large_cluster_and_similar_non_duplicates_skip_pairwise_comparison(
    spark, monkeypatch
):
    original_fn = near_links._links_between_stars
    block_pair_counts = []

    def spy(pairs_df, *args):
        block_pair_counts.append(pairs_df.count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(near_links, "_links_between_stars", spy)
    template = numbered_words("w", 0, 100)
    texts = [
        f"{template} {numbered_words(f'own{n}-', 0, 1 if n < 1500 else 25)}"
        for n in range(3000)
    ]
    result_df = with_components(
        documents(spark, texts), SimilarityConfig(0.85, shingles_per_block=10_000)
    )
    assert values(result_df, "component_id") == [0] * 1500 + list(range(1500, 3000))
    assert block_pair_counts == [0]


def test_comparisons_grow_sublinearly_for_templated_pages(spark, monkeypatch):
    original_fn = near_links._links_between_stars
    pair_counts = []

    def spy(pairs_df, blocks_df, *args):
        sizes = Counter(row.block for row in blocks_df.collect())
        pair_counts.append(
            sum(
                sizes[left] * sizes[right] / (1 + (left == right))
                for left, right in pairs_df.collect()
            )
        )
        return original_fn(pairs_df, blocks_df, *args)

    monkeypatch.setattr(near_links, "_links_between_stars", spy)
    rng = random.Random(0)
    template = " {} ".join(
        [
            *[numbered_words(f"w{field}-", 0, 9) for field in range(17)],
            numbered_words("end", 0, 25),
        ]
    )
    for n_pages in (500, 1000):
        texts = [
            template.format(*rng.choices(["yes", "no"], k=17)) for _ in range(n_pages)
        ]
        result_df = with_components(documents(spark, texts), SimilarityConfig(0.85))
        assert values(result_df, "doc_id", "n_shingles", "component_id") == brute_force(
            texts, 85
        )
    print("pairs compared:", pair_counts)
    assert pair_counts[1] < 2 * pair_counts[0] and pair_counts[1] < 1000**2 / 20


def test_edge_case_rows_are_assigned_components_and_deduplicated(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, make_text(4, 40)),
        (4, make_text(4, 40).upper()),
        (7, LONG_TEXT + " more"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "kept", "component_id")
    result_df = with_components(docs_df)
    assert values(result_df, "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        (None, 4, False),
        *[(doc_id, doc_id, True) for doc_id in (-5, 1, 2, 3, 4, 4, 4, 4, 7)],
        (2**62, 7, False),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert values(deduped_df, "doc_id") == [None, None, -5, 1, 2, 3, 4, 4, 7]
    assert deduped_df.columns == docs_df.columns
    assert_clashing_columns_kept(result_df)


def test_empty_input_returns_no_rows(spark):
    assert with_components(documents(spark, [])).collect() == []
