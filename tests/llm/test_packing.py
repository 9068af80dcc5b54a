"""Tests for tokenization against the tokenizers library, and for sequence packing correctness and invariants."""

import random
import struct
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulselake.llm.packing import assemble_sequences, best_fit, pack
from pulselake.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from pulselake.llm.token_pieces import CachingTokenizer, tokenize_and_chunk
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    in_order,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    ".",
    "?!",
    "J",
    "\u030c",
    "Σ",
    "İ",
    "ß",
    "Íà",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def both_tokenizers(request) -> tuple[CachingTokenizer, Tokenizer]:
    return CachingTokenizer(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def unpack_token_ids(data: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", data)]


def loads(packed_df, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous and fit within capacity."""
    sequence_lengths = []
    for _, chunks in groupby(
        values(packed_df, "sequence_id", "offset", "length"), key=lambda chunk: chunk[0]
    ):
        _, offsets, lengths = zip(*chunks)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=255))
        | st.sampled_from(EDGE_CASE_FRAGMENTS)
    )
)
def test_token_ids_match_reference_tokenizer(both_tokenizers, parts):
    tokenizer, reference = both_tokenizers
    texts = ["".join(parts), *parts]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == expected


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(sizes):
    bin_loads = {}
    for size, bin_id, offset in zip(sizes, *best_fit(sizes, 20)):
        best_load = max(
            (load for load in bin_loads.values() if load + size <= 20), default=0
        )
        assert offset == bin_loads.get(bin_id, 0) == best_load
        bin_loads[bin_id] = offset + size


def test_splits_only_documents_exceeding_capacity(spark):
    docs_df = documents(spark, ["a " * 3, "a " * 4, "a " * 7, None])
    chunks_df = tokenize_and_chunk(
        docs_df, get_tokenizer_path(WORD_TOKENIZER), end_id=1, capacity=4
    )
    expected = [
        (0, 0, 0, 4),
        (1, 0, 0, 4),
        (1, 1, 4, 1),
        (2, 0, 0, 4),
        (2, 1, 4, 4),
        (3, 0, 0, 1),
    ]
    assert values(chunks_df, "doc_id", "piece", "start", "length") == expected


def test_tree_merge_repacks_underfilled_bins(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 30) for _ in range(1500)]
    chunks_df = make_df(spark, "length INT", [(size,) for size in sizes])
    merged, unmerged = (
        loads(pack(chunks_df, 200, min_fill, group_size=30, fan_in=4), 200)
        for min_fill in (0.99, 0)
    )
    assert sum(merged) == sum(unmerged) == sum(sizes)
    assert len(merged) < 1.04 * sum(sizes) / 200 < 0.9 * len(unmerged)


def test_tree_merge_reaches_root_when_most_items_need_separate_bins(spark):
    # One of the 16 groups has only zero-length chunks, so all other bins can still fit the smallest item. Two
    # half-capacity chunks are placed in groups that are merged only at the root.
    grouped_df = spark.range(320, numPartitions=1).selectExpr(
        "id", "xxhash64(id) & 15 AS group"
    )
    pair_ids = dict(
        values(grouped_df.filter("group IN (2, 3)"), "group", "id")
    ).values()
    chunks_df = grouped_df.selectExpr(
        f"CASE WHEN group = 0 THEN 0 WHEN id IN {tuple(pair_ids)} THEN 10 ELSE 11 END AS length"
    )
    assert sorted(set(loads(pack(chunks_df, 20, group_size=20, fan_in=2), 20))) == [
        11,
        20,
    ]


def test_large_items_use_separate_bins_and_invalid_lengths_are_unassigned(spark):
    chunks_df = make_df(spark, "length INT", [(6,)] * 300 + [(None,), (-1,), (11,)])
    packed_df = pack(chunks_df, 10, group_size=20)
    assert loads(packed_df.filter("length = 6"), 10) == [6] * 300
    assert values(
        packed_df.filter("sequence_id IS NULL AND offset IS NULL"), "length"
    ) == [None, -1, 11]


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS), "piece", "start", "length", "ids", "offset"
    )
    packed_df = pack(tokenize_and_chunk(docs_df, tokenizer_path, end_id=1))
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    chunks = values(packed_df, "doc_id", "start", "sequence_id", "offset", "length")
    actual = [
        (doc_id, start, unpack_token_ids(sequences[seq_id])[pos : pos + size])
        for doc_id, start, seq_id, pos, size in chunks
    ]

    reference, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, ids[start : start + 4096])
            for start in range(0, len(ids), 4096)
        ]
    assert in_order(actual) == in_order(expected)
    assert sum(loads(packed_df, 4096)) == sum(len(ids) for *_, ids in expected)
    assert_clashing_columns_kept(packed_df)
    assert (
        pack(
            tokenize_and_chunk(documents(spark, []), tokenizer_path, end_id=1)
        ).collect()
        == []
    )
