"""Tests for each stage of the corpus pipeline. The toxic phrases and credentials are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    make_text,
    with_clashing_columns,
)

NOTICE = "All rights reserved by nobody."
CLEAN_DOCS = {100 + i: make_text(("clean", i), 80) for i in range(60)}
TOXIC_DOCS = {
    200 + i: f"{make_text(('toxic', i), 80)} you grumbling zonk" for i in range(20)
}
INJECTED_DOCS = {
    300: f"{make_text(300, 80)}\n{NOTICE}",
    301: f"{NOTICE}\n{make_text(301, 80)}",
    302: CLEAN_DOCS[100] + " and more",
    303: CLEAN_DOCS[101],
    304: f"{make_text(304, 80)} password=hunter2222",
}


def write_tables(spark, data_dir, rows: list, labels: list) -> None:
    docs_df = with_clashing_columns(
        documents(spark, rows), "score", "rejected", "n_lines", "n_redacted", "kept"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_changes_only_targeted_documents(spark, tmp_path, scratch):
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in (*CLEAN_DOCS, *TOXIC_DOCS)
        if doc_id % 4
    ]
    write_tables(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), *EDGE_CASE_ROWS],
        labels,
    )
    docs_df = input_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch.keep(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        outputs[name] = dict(
            values(docs_df.filter("doc_id BETWEEN 100 AND 999"), "doc_id", "text")
        )

    assert outputs["toxicity"] == CLEAN_DOCS | INJECTED_DOCS
    del outputs["toxicity"][303]
    assert outputs["line_dedup"] == outputs["toxicity"] | {301: make_text(301, 80)}
    assert outputs["line_dedup"].items() - outputs["near_dedup"].items() == {
        (302, INJECTED_DOCS[302])
    }
    assert outputs["secret_scan"] == outputs["near_dedup"] | {
        304: f"{make_text(304, 80)} password=<SECRET>"
    }
    assert set(values(docs_df, "n_chars = length(text)", "score", "n_redacted")) == {
        (True, "score", "n_redacted")
    }
    assert values(docs_df.filter("doc_id IS NULL OR doc_id < 100"), "doc_id") == [
        None,
        None,
        -5,
        1,
        2,
        3,
        4,
        4,
    ]
    assert_clashing_columns_kept(docs_df)

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert values(packed_df.filter("piece = 0"), "doc_id") == values(docs_df, "doc_id")


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "one null text"])
def test_run_on_minimal_input_retains_only_final_checkpoint(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length") == [
        (1, 1)
    ] * len(rows)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
