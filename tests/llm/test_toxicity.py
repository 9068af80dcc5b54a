"""Tests for the toxicity classifier's gradients, held-out accuracy and threshold calibration."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulselake.llm import queries, toxicity
from pulselake.llm.text_cnn import CnnConfig, TextCnn
from tests.builders import make_df, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    reference_hash,
    with_clashing_columns,
    words,
)

SMALL_CNN_SETTINGS = CnnConfig(buckets=2**16, steps=150)
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def sample(seed: int, phrases: list[str]) -> str:
    """Generate text with the given phrases (synthetic insults) inserted at random positions."""
    tokens, rng = words(seed, 60), random.Random(seed)
    for phrase in phrases:
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


TEXTS = [
    sample(n, [f"Grumbl{words(n, 1)[0]}", "zonk"] if n % 4 == 0 else [])
    for n in range(300)
]
TOXIC_LABELS = [int(n % 4 == 0) for n in range(300)]


@pytest.fixture(scope="module")
def model() -> TextCnn:
    return TextCnn(SMALL_CNN_SETTINGS).fit(TEXTS[:200], TOXIC_LABELS[:200])


def test_classifies_held_out_texts_and_unseen_word_forms(model):
    assert list(model.probabilities(TEXTS[200:]) >= 0.5) == TOXIC_LABELS[200:]
    assert model.probabilities(["on the GRUMBLISH re"])[0] > 0.5


def test_detects_toxic_word_at_end_of_long_text_and_scores_batch_items_independently(
    model,
):
    batch_scores = model.probabilities(
        [LONG_TEXT, LONG_TEXT + " zonk", "", "zonk", "..."]
    )
    assert batch_scores[1] > 0.5 and batch_scores[1] > batch_scores[0]
    assert batch_scores[2:] == pytest.approx(
        [model.probabilities([text])[0] for text in ("", "zonk", "")]
    )


def test_scores_match_reference_forward_pass(model):
    def embed_word(word: str) -> list[float]:
        forms = [word, *[word[:length] for length in SMALL_CNN_SETTINGS.stem_lengths]]
        buckets = [
            1 + (reference_hash(form) >> i) % (SMALL_CNN_SETTINGS.buckets - 1)
            for i, form in enumerate(forms)
        ]
        return [
            sum(components) for components in zip(*model.embeddings[buckets].tolist())
        ]

    def predict_probability(text: str) -> float:
        padding = [[0.0] * SMALL_CNN_SETTINGS.dimensions] * 3
        vectors = [
            *padding,
            *map(embed_word, re.findall(r"[^\W\d_]+", text.lower())),
            *padding,
        ]
        windows = [
            sum(vectors[start : start + 3], []) for start in range(len(vectors) - 2)
        ]
        logit = float(model.bias[0])
        for kernel, bias, weight in zip(
            model.filters.tolist(), model.filter_bias.tolist(), model.weights.tolist()
        ):
            pooled = bias + max(math.sumprod(kernel, window) for window in windows)
            logit += weight * max(pooled, 0.1 * pooled)
        return 1 / (1 + math.exp(-logit))

    texts = [*TEXTS[200:208], "", "Zonk, ÉCOLE!"]
    assert model.probabilities(texts) == pytest.approx(
        [*map(predict_probability, texts)], rel=1e-4
    )


def test_wide_filters_learn_word_order():
    texts = [sample(n, ["kill you" if n % 2 else "you kill"]) for n in range(400)]
    labels = [n % 2 for n in range(400)]
    config = CnnConfig(buckets=2**16, steps=1500, embedding_rate=1.0, word_dropout=0)
    predicted = (
        TextCnn(config).fit(texts[:300], labels[:300]).probabilities(texts[300:]) >= 0.5
    )
    assert np.mean(predicted == labels[300:]) > 0.9


def test_gradients_match_finite_differences():
    network = TextCnn(CnnConfig(buckets=2**12, steps=3, embedding_rate=0)).fit(
        TEXTS[:20], TOXIC_LABELS[:20]
    )
    features, starts = network._features(TEXTS[20:26])
    labels = np.array(TOXIC_LABELS[20:26])
    stops = np.append(starts[1:], features.shape[1])
    gradients = network._backpropagate(
        features, network._windows(network._vectors(features)), stops, labels
    )

    def compute_loss(param: np.ndarray, delta: float) -> float:
        param.flat[0] += delta
        probabilities = network.probabilities(TEXTS[20:26])
        param.flat[0] -= delta
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for param, grad in zip(
        [network.filters, network.filter_bias, network.weights, network.bias], gradients
    ):
        assert (
            compute_loss(param, 1e-3) - compute_loss(param, -1e-3)
        ) / 2e-3 == pytest.approx(grad.flat[0], abs=1e-4)


def test_thresholds_maximise_f1_per_language(spark):
    rows = [
        ("en", 0.1, 0),
        ("en", 0.6005, 0),
        ("en", 0.8005, 1),
        ("en", 1.0, 1),
        ("rare", 0.9, 1),
        ("rare", 0.1, 0),
    ]
    rows += [(None, 0.0, 0), (None, 0.2005, 1), (None, 0.2005, 0), (None, 0.3, 1)]
    thresholds = toxicity.find_best_thresholds(
        make_df(spark, "lang STRING, score DOUBLE, toxic INT", rows), min_examples=2
    )
    assert values(thresholds, "lang", "threshold", "f1") == [
        (None, 0.1005, 0.8),
        ("en", 0.7005, 1.0),
    ]
    scores_df = make_df(
        spark,
        "lang STRING, score DOUBLE",
        [("en", 0.7), (None, 0.1005), ("rare", 0.5), ("new", 0.4)],
    )
    actual = values(
        toxicity.apply_thresholds(scores_df, thresholds), "lang", "rejected"
    )
    assert actual == [(None, True), ("en", False), ("new", False), ("rare", True)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(TextCnn, "fit", lambda self, *args: fit_calls.append(args))
    docs = documents(spark, TEXTS)
    labels = make_df(spark, LABEL_SCHEMA, list(enumerate(TOXIC_LABELS)))
    for df in (docs, docs.repartition(7)):
        toxicity.draw_sample(df, labels, max_rows_per_label=10).fit(SMALL_CNN_SETTINGS)
    toxicity.draw_sample(docs, labels, max_characters=3000).fit(SMALL_CNN_SETTINGS)
    assert fit_calls[0] == fit_calls[1] and fit_calls[0][1:] == (
        [0] * 10 + [1] * 10,
        75 / 225,
    )
    assert 2000 < sum(map(len, fit_calls[2][0])) <= 3000 and set(
        fit_calls[2][0]
    ) <= set(TEXTS)


def test_out_of_fold_scores_prevent_calibration_on_memorised_labels(spark):
    # Random noise: every third text is labelled toxic and shares nothing with any text except its own duplicate.
    word_lists = [
        ["".join(random.Random(f"{n} {k}").choices("abcdefgh", k=9)) for k in range(20)]
        for n in range(150)
    ]
    texts = [*map(" ".join, word_lists)]
    docs = documents(spark, texts * 2)
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n % 3 == 0)) for n in range(300)])
    sample = toxicity.draw_sample(docs, labels)
    score_col = toxicity.build_score_column(spark, sample.fit(SMALL_CNN_SETTINGS))
    oof_scores = sample.cross_scores(SMALL_CNN_SETTINGS)
    assert len(oof_scores) == len(texts)
    assert (
        min(values(toxicity.calibrate(docs, labels, score_col, oof_scores[:0]), "f1"))
        > 0.9
    )
    assert (
        max(
            values(toxicity.calibrate(docs, labels, score_col, oof_scores), "f1"),
            default=0,
        )
        < 0.5
    )


def test_classifies_every_row_with_edge_case_texts_and_labels(spark):
    rows = [(100 + n, text, "en") for n, text in enumerate(TEXTS)] + EDGE_CASE_ROWS
    labels = [(100 + n, toxic) for n, toxic in enumerate(TOXIC_LABELS)] + [
        (100, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (4, 7),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "score", "threshold", "rejected", "toxic"
    )
    classified_df = toxicity.classify_toxicity(
        docs, make_df(spark, LABEL_SCHEMA, labels)
    )
    actual = values(classified_df, "doc_id", "score", "rejected")
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score, _ in actual)
    assert [doc_id for doc_id, _, rejected in actual if rejected] == list(
        range(100, 400, 4)
    )
    assert_clashing_columns_kept(classified_df)


@pytest.mark.parametrize(
    ("rows", "labels", "scores"),
    [([], [], []), (["a"], [], [0]), (["a"], [(0, 1)], [1])],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, labels, scores):
    assert (
        values(
            toxicity.classify_toxicity(
                documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
            ),
            "score",
        )
        == scores
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    docs, labels = (
        spark.read.parquet(str(data_dir / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    scores_df = queries.toxicity_scores(spark, str(data_dir))
    held_out_df = scores_df.filter("held_out").join(labels, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = toxic))").first()[0] > 0.95

    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.withColumn("lang", F.lit("xx")).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_df = queries.toxicity_scores(spark, str(tmp_path))
    assert dict(values(rerun_df, "doc_id", "score")) == pytest.approx(
        dict(values(scores_df, "doc_id", "score")), abs=1e-6
    )
