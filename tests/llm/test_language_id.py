"""Tests for language identification: held-out accuracy, mixed-language text and mixture proportions."""

import math
import random
from itertools import combinations

import pytest

from pulselake.llm import language_id, queries
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_clashing_columns_kept,
    documents,
    make_text,
    with_clashing_columns,
)

TRAINING_ROWS = [
    (doc_id, make_text(doc_id, 300, lang), lang)
    for lang in SYLLABLES
    for doc_id in range(20)
]


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageModel:
    return language_id.train(
        documents(
            spark,
            [*TRAINING_ROWS, (0, "no label", None), (1, None, "xx"), (2, "123", "xx")],
        )
    )


def test_training_skips_languages_without_alphabetic_text(model):
    assert model.languages == ("de", "en", "es")


def test_detects_languages_and_proportions_in_mixed_text(model):
    text = make_text("a", 2000, "es")[:7000] + " " + make_text("b", 2000, "en")[:3000]
    primary_lang, score, proportions = model.identify(text)
    assert (primary_lang, score) == ("es", pytest.approx(0.7, abs=0.03))
    assert dict(proportions) == pytest.approx({"es": 0.7, "en": 0.3}, abs=0.03)


def test_single_foreign_word_does_not_add_language(model):
    assert model.identify(make_text("c", 3000, "de") + " mente")[2] == [("de", 1.0)]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = language_id.train(
        documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert tied_model.identify("same") == ("a", pytest.approx(0.5), [("a", 1.0)])


def test_edge_case_rows_are_classified_by_text_only(spark, model):
    rows = [*EDGE_CASE_ROWS[:-2], EDGE_CASE_ROWS[-1], (9, "12 + ³ = ?", "en")]
    result_df = language_id.identify_languages(
        with_clashing_columns(documents(spark, rows), "score", "languages"), model
    )
    assert values(result_df, "doc_id", "lang_pred", "round(score)") == [
        (None, "es", 1),
        *[(doc_id, "und", 0) for doc_id in (None, 1, 2, 3)],
        *[(4, lang, 1) for lang in ("de", "en", "en")],
        (9, "und", 0),
        (2**62, "en", 1),
    ]
    assert model.identify("東")[0] in model.languages
    assert_clashing_columns_kept(result_df)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = language_id.train(documents(spark, []))
    assert empty_model.identify("text") == ("und", 0, [])
    assert (
        language_id.identify_languages(documents(spark, []), empty_model).collect()
        == []
    )


def test_training_scales_to_300_languages(spark):
    def make_sample(lang_index: int, seed: int) -> str:
        letters = [chr(0x4E00 + 5 * lang_index + offset) for offset in range(5)]
        return "".join(random.Random(seed).choices([*letters, " "], k=200))

    model = language_id.train(
        documents(spark, [(n, make_sample(n, 0), str(n)) for n in range(300)]).coalesce(
            1
        )
    )
    assert [model.identify(make_sample(n, 1))[0] for n in range(300)] == [
        str(n) for n in range(300)
    ]
    assert len(model.boosts) < 300 * 600


@pytest.mark.parametrize(
    "sizes", [(300, 0, 0), (200, 100, 0), (60, 150, 100), (0, 300, 2)], ids=str
)
def test_selected_languages_match_exhaustive_em_search(model, sizes):
    text = " ".join(
        make_text("mixed", size, lang) for size, lang in zip(sizes, model.languages)
    )
    buckets, counts = language_id.count_ngrams(text)
    ngrams = list(zip(model.probabilities(buckets).T.tolist(), counts.tolist()))
    total = counts.sum()

    def fit_mixture(subset: tuple) -> tuple[float, dict]:
        weights = dict.fromkeys(subset, 1 / len(subset))
        for _ in range(30):
            mixture = [sum(weights[k] * p[k] for k in subset) for p, _ in ngrams]
            weights = {
                k: sum(n * weights[k] * p[k] / m for (p, n), m in zip(ngrams, mixture))
                / total
                for k in subset
            }
        log_likelihood = sum(n * math.log(m) for (_, n), m in zip(ngrams, mixture))
        return (
            log_likelihood
            - len(subset) * (model.fixed_penalty + model.penalty_per_gram * total),
            weights,
        )

    _, best = max(
        fit_mixture(subset)
        for size in (1, 2, 3)
        for subset in combinations(range(3), size)
    )
    assert dict(model.identify(text)[2]) == pytest.approx(
        {model.languages[k]: best[k] for k in best}, abs=0.005
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    held_out_df = queries.document_languages(spark, str(data_dir)).filter("held_out")
    eval_df = held_out_df.join(
        spark.read.parquet(str(data_dir / "documents.parquet")), "doc_id"
    )
    assert eval_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97

    relabel_expr = "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    docs_df = spark.read.parquet(str(data_dir / "documents.parquet")).selectExpr(
        "doc_id", "text", relabel_expr
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(
        queries.document_languages(spark, str(tmp_path)).filter("held_out")
    ) == values(held_out_df)
