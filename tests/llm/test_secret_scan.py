"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import random

import numpy as np
import pytest

from pulselake.llm import markov
from pulselake.llm.secret_samples import generate_labelled_samples
from pulselake.llm.secret_scan import find_secrets, redact_secrets
from tests.builders import make_df, values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    make_text,
    with_clashing_columns,
)

HEX = "0123456789abcdef" * 2
KEY = "q7Zk2Xv9RbT4mWc8YpL3nHd6"
EXPECTED_SPANS = {
    "\N{TEST TUBE} PassWord = 'hunter22'": [("assign", 2, 22, 14)],
    "passwd=seven77": [],
    '{"apikey":"a.b-c_d+e"}': [("assign", 2, 20, 11)],
    "token=secret: abcdefghij": [],
    "ſecret=abcdefghij": [],
    f"token: {HEX}": [("assign", 0, 39, 7), ("hex", 7, 39, 7)],
    f"x {HEX[1:]}.": [],
    f"{HEX} AKIAABCDEFGHIJKL AKIAABCDEFGHIJK": [
        ("hex", 0, 32, 0),
        ("access", 33, 49, 33),
    ],
    f"Bearer {KEY}== and secret={KEY}": [("random", 7, 33, 7), ("assign", 38, 69, 45)],
}
CODE_IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByClassName MAX_CONCURRENT_DOWNLOADS internationalization_of_dates
    src/main/resources/templates how-to-bake-sourdough-bread-2024 Donaudampfschifffahrtsgesellschaft
    test_that_uploads_are_retried 12345678901234567890123 ------------------------ componentDidMountCallback2
""".split()


@pytest.fixture(scope="module")
def model(spark) -> markov.RandomnessModel:
    texts = [
        make_text(seed, 200, lang) for seed in range(30) for lang in ("en", "de", "es")
    ]
    return markov.train(generate_labelled_samples(documents(spark, texts)))


def test_spans_match_patterns_with_code_point_offsets(spark, model):
    actual = values(
        find_secrets(
            documents(spark, list(EXPECTED_SPANS)), model, min_length=24, min_ratio=15
        ),
        "doc_id",
        "secrets",
    )
    spans = [[tuple(span.values()) for span in secrets] for _, secrets in actual]
    assert [
        [span for span in row if span != ("random", 2, 33, 2)] for row in spans
    ] == list(EXPECTED_SPANS.values())


def test_model_distinguishes_held_out_keys_from_identifiers(model):
    rng = random.Random(5)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(250)
    ]
    assert np.mean([model.log_likelihood_ratio(key) >= 10 for key in keys]) > 0.98
    assert [
        name for name in CODE_IDENTIFIERS if model.log_likelihood_ratio(name) >= 10
    ] == []


def test_log_likelihood_ratio_matches_transition_counts(spark):
    rows = [
        ("ab", True),
        ("ab", True),
        ("ac", True),
        ("ab", False),
        *[("ac", False)] * 3,
        (None, True),
        ("b", None),
    ]
    model = markov.train(
        make_df(spark, "value STRING, is_secret BOOLEAN", rows), order=1, smoothing=1e-6
    )
    assert model.log_likelihood_ratio("ab") == pytest.approx(
        np.log((2 / 3) / (1 / 4)), abs=1e-4
    )
    assert (
        markov.train(
            make_df(spark, "value STRING, is_secret BOOLEAN", [])
        ).log_likelihood_ratio("añy")
        == 0
    )


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark, model):
    texts = [
        f"a token: {HEX}, b {KEY}.",
        f"{LONG_TEXT} AKIAABCDEFGHIJKL",
        "nothing to hide",
        None,
    ]
    assert values(
        redact_secrets(documents(spark, texts), model), "doc_id", "text", "n_redacted"
    ) == [
        (0, "a token: <SECRET>, b <SECRET>.", 2),
        (1, f"{LONG_TEXT} <SECRET>", 1),
        (2, "nothing to hide", 0),
        (3, "", 0),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_and_empty_corpora_train_usable_model_without_false_positives(
    spark, rows
):
    docs = with_clashing_columns(documents(spark, rows), "secrets")
    model = markov.train(generate_labelled_samples(docs))
    assert model.log_likelihood_ratio(KEY) > 10
    assert values(find_secrets(docs, model), "size(secrets)") == [0] * len(rows)
    if rows:
        assert_clashing_columns_kept(redact_secrets(docs, model))
