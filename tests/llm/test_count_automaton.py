"""Tests for count automata, using collections.Counter as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm.count_automaton import CountAutomaton, Phrases, sort_keys, union

PHRASES = st.lists(
    st.lists(st.sampled_from(["a", "b", "é", "", "a\x00"]), min_size=1, max_size=4),
    max_size=30,
)


def make_phrases(word_lists: list) -> Phrases:
    return Phrases.of_lists(pa.array(word_lists, pa.list_(pa.string())))


def expand_prefixes(word_lists: list) -> list[tuple]:
    return [tuple(words[: i + 1]) for words in word_lists for i in range(len(words))]


def count_phrases(phrases: Phrases) -> dict:
    counts = dict(
        zip(map(tuple, phrases.as_lists().to_pylist()), phrases.counts.tolist())
    )
    assert len(counts) == len(phrases)
    return counts


@settings(deadline=None)
@given(st.lists(PHRASES, min_size=1, max_size=4), st.integers(1, 4))
def test_union_of_serialized_automata_sums_counts_and_filters_by_min_count(
    shards, min_count
):
    serialized = [
        make_phrases(expand_prefixes(shard)).automaton().to_bytes() for shard in shards
    ]
    expected = Counter(phrase for shard in shards for phrase in expand_prefixes(shard))
    merged = union([*map(CountAutomaton.from_bytes, serialized)], min_count)
    assert count_phrases(merged) == {
        phrase: count for phrase, count in expected.items() if count >= min_count
    }


@settings(deadline=None)
@given(PHRASES, PHRASES)
def test_composition_multiplies_weights_of_common_phrases(left, right):
    left_counts, right_counts = (
        Counter(map(tuple, word_lists)) for word_lists in (left, right)
    )
    composed = make_phrases(left).automaton().compose(make_phrases(right).automaton())
    assert count_phrases(composed) == {
        key: left_counts[key] * right_counts[key] for key in left_counts & right_counts
    }


@settings(deadline=None)
@given(PHRASES, PHRASES)
def test_matched_lengths_uses_longest_prefix_match(indexed, queries):
    expected = [
        len(set(expand_prefixes([words])) & set(expand_prefixes(indexed)))
        for words in queries
    ]
    assert (
        make_phrases(indexed)
        .automaton()
        .matched_lengths(make_phrases(queries))
        .tolist()
        == expected
    )


def test_common_suffixes_share_states():
    automaton = make_phrases([[str(i), "of", "course"] for i in range(100)]).automaton()
    assert (automaton.start + 1, len(automaton.labels)) == (4, 102)


def test_counts_are_exact_beyond_32_bits():
    phrases = make_phrases([["a"]])
    high_count_phrases = Phrases(
        phrases.symbols, phrases.labels, np.array([2**60 + 1]), phrases.counted_from
    )
    automata = [
        CountAutomaton.from_bytes(shard.automaton().to_bytes())
        for shard in (high_count_phrases, phrases)
    ]
    assert count_phrases(union(automata)) == {("a",): 2**60 + 2}


def test_sort_keys_order_labels_too_wide_for_one_integer():
    rows = (
        np.random.default_rng(0)
        .choice([-1, 0, 5, 2**31 - 2], (500, 6))
        .astype(np.int32)
    )
    assert rows[np.argsort(sort_keys(rows.T))].tolist() == sorted(rows.tolist())
