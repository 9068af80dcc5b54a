"""Tests for line deduplication against hand-computed cases and a brute-force reference."""

import random
from collections import defaultdict

import pytest

from pulselake.llm.line_dedup import drop_repeated_lines
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    assert_native_plan,
    documents,
    in_order,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force(rows: list[tuple], min_documents: int, keep_first: bool) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs = [(doc_id, (text or "").split("\n")) for doc_id, text, *_ in rows]
    doc_ids_by_key = defaultdict(set)
    for doc_id, lines in docs:
        for line in lines:
            doc_ids_by_key[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, key: str) -> bool:
        first_doc_id = min(doc_ids_by_key[key] - {None}, default=None)
        return (
            len(key) < 10
            or len(doc_ids_by_key[key]) < min_documents
            or (keep_first and doc_id == first_doc_id)
        )

    deduped = [
        (
            doc_id,
            lines,
            [line for line in lines if should_keep(doc_id, normalize(line))],
        )
        for doc_id, lines in docs
    ]
    return in_order(
        [
            (doc_id, "\n".join(kept), len(lines), len(lines) - len(kept))
            for doc_id, lines, kept in deduped
        ]
    )


def test_duplicate_line_of_min_length_is_kept_only_in_first_document(spark):
    texts = [
        "Ten chars!\nnine char\nTen chars!\nÉcole normale",
        " \x0bTEN CHARS!\r\nnine char\nécole normale\n\xa0Ten chars!\n",
        "ten chars!",
        "only in this one\nonly in this one",
    ]
    assert values(drop_repeated_lines(documents(spark, texts)), *RESULT_COLUMNS) == [
        (0, texts[0], 4, 0),
        (1, "nine char\nécole normale\n\xa0Ten chars!\n", 5, 1),
        (2, "", 1, 1),
        (3, texts[3], 2, 0),
    ]


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (4, False)])
def test_random_and_edge_case_rows_match_brute_force(spark, min_documents, keep_first):
    rng = random.Random(0)
    pool = [
        f"{pad}{word} number {n}"
        for n in range(60)
        for word in ("Line", "LINE", "Ñ")
        for pad in ("", "\t")
    ]
    rows = [
        (rng.choice([None, *range(50)]), "\n".join(rng.choices(pool, k=6)))
        for _ in range(60)
    ]
    rows += [*EDGE_CASE_ROWS, (2**62 + 1, EDGE_CASE_ROWS[-1][1])]
    docs_df = with_clashing_columns(documents(spark, rows), "n_lines", "n_dropped")
    result_df = drop_repeated_lines(docs_df, min_documents, keep_first=keep_first)
    assert values(result_df, *RESULT_COLUMNS) == brute_force(
        rows, min_documents, keep_first
    )
    assert_clashing_columns_kept(result_df)


def test_filter_on_large_deduplicated_text_runs_in_linear_time(spark):
    unique_lines = "\n".join(map(str, range(300_000)))
    result_df = drop_repeated_lines(
        documents(spark, ["a shared line", f"\n{unique_lines}\na shared line\n"])
    )
    assert values(result_df.filter("text LIKE '%7%'"), "text") == [
        f"\n{unique_lines}\n"
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(drop_repeated_lines(documents(spark, [])), *RESULT_COLUMNS) == []


def test_deduplicates_line_shared_by_all_documents_without_python_udfs(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "concat('All rights reserved.\\nbody of ', id) AS text"
    )
    result_df = drop_repeated_lines(docs_df)
    assert values(result_df.groupBy("n_dropped").count()) == [(0, 1), (1, 4999)]
    assert_native_plan(result_df)
