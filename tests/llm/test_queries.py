"""Tests for the built-in corpus queries against SQL, tokenizer library and pure Python references."""

import hashlib
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulselake.llm import queries, queries_sql
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import documents
from tests.llm.test_personal_data import PATTERNS, reference_spans


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.near_duplicate_components,
        queries.nearest_vectors,
        queries.top_collocations,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(
        query(spark, folder),
        run_sql(getattr(queries_sql, query.__name__.upper()), folder),
    )


def test_round_trip_digests_match_sentencepiece(spark, folder, texts):
    reference = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = [(doc_id, reference.encode(text)) for doc_id, text in texts]
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(reference.decode(ids)))
        for n, ids in encoded
    ]
    assert values(queries.piece_round_trip(spark, folder)) == expected


def test_secret_spans_match_reference_patterns_without_false_positives(
    spark, folder, texts
):
    assignment_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    expected = []
    for doc_id, text in texts:
        matches = [
            (kind, min_length, match)
            for kind, regex, min_length in rules
            for match in re.finditer(regex, text)
        ]
        spans = [
            (kind, *match.span())
            for kind, min_length, match in matches
            if len(match[1]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *[serialized.count(kind) for kind, *_ in rules],
                sha256(serialized),
                serialized,
            )
        )
    assert values(queries.secret_spans(spark, folder)) == expected


def test_detects_injected_random_key_not_covered_by_patterns(spark, folder, tmp_path):
    # This key is synthetic.
    injected_df = documents(
        spark, [(-1, "The key is q7Zx9LmW2vKp8RtY4nBs6HdJ3gFc5Ue1, they said.")]
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").unionByName(injected_df)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert values(
        queries.secret_spans(spark, str(tmp_path)).filter("doc_id = -1"), "spans"
    ) == ["random:11:43"]


def test_packed_chunks_match_reference_with_near_optimal_sequence_count(
    spark, folder, texts
):
    reference = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts:
        ids = [*reference.encode(text, add_special_tokens=False).ids, 1]
        for index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed_df = queries.packed_sequences(spark, folder)
    assert values(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        len(set(values(packed_df, "sequence_id")))
        <= sum(length for *_, length, _ in expected) / 4096 + 2
    )


def test_plain_pii_matches_reference_and_clean_documents_have_no_findings(
    spark, folder, texts
):
    for (doc_id, text), (*actual, spans) in zip(
        texts, values(queries.personal_data_spans(spark, folder)), strict=True
    ):
        plain_spans = ["{}:{}:{}".format(*span) for span in reference_spans(text)]
        serialized = ",".join(plain_spans)
        assert actual == [doc_id, *map(serialized.count, PATTERNS), sha256(serialized)]
        assert (
            ",".join(
                span for span in spans.split(",") if not span.startswith("disguised_")
            )
            == serialized
        )
        assert bool(spans) == bool(plain_spans)
