"""Tests for detecting and masking plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm.disguises import HOMOGLYPHS, plain_character, deobfuscate
from pulselake.llm.personal_data import (
    PLAIN_KINDS,
    find_personal_data,
    findings,
    mask_personal_data,
)
from tests.builders import values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"aZ0059..@@+- ()_é\u200b７…",
    "255",
    "256",
    "4111 1111",
    "1.1",
    " at ",
    "(dot)",
    " two",
    "one",
    "%40",
    "l",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=2000)
@given(TEXTS)
def test_plain_findings_match_reference_patterns(text):
    assert [
        finding[:3] for finding in findings(text) if finding.kind in PLAIN_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        "a@b.c_x@d.e@f.g",
        "999.1.1.1.1.2.3.4 000001.2.3.4",
        "+1 4111111111111111@a.b",
        "+000000000000 +1 (0) 2",
    ],
)
def test_adjacent_and_invalid_matches_are_not_rescanned(text):
    assert [finding[:3] for finding in findings(text)] == reference_spans(text)


@pytest.mark.parametrize(
    ("written", "kind", "value"),
    [
        ("ann [at] example [dot] org", "email", "ann@example.org"),
        ("Ann.Lee(AT)example.org", "email", "ann.lee@example.org"),
        (
            "ann dot lee at mail dot example dot org",
            "email",
            "ann.lee@mail.example.org",
        ),
        ("ann-at-example-dot-org", "email", "ann@example.org"),
        ("ana arroba example punto com", "email", "ana@example.com"),
        ("аnn＠ехаmрlе．org", "email", "ann@example.org"),
        ("an\u200bn@exam\xadple.org", "email", "ann@example.org"),
        ("oﬃce.josé@example.org", "email", "office.jose@example.org"),
        ("&#97;nn&#x40;example&period;org", "email", "ann@example.org"),
        ("ann%40example%2Eorg", "email", "ann@example.org"),
        ("ann  at\nexample\tdot  org", "email", "ann@example.org"),
        ("ann *at* example 'dot' org", "email", "ann@example.org"),
        ("ann.lee at example.org", "email", "ann.lee@example.org"),
        ("ann@ example.org", "email", "ann@example.org"),
        ("4lll llll 1I11 l111", "card", "4111 1111 1111 1111"),
        ("plus 1 2O2 555 O142", "phone", "+1 202 555 0142"),
        ("192[.]0[.]2[.]17", "ip", "192.0.2.17"),
        ("one nine two dot zero dot two dot seven", "ip", "192.0.2.7"),
        ("４１１１ １１１１ １１１１ １１１１", "card", "4111 1111 1111 1111"),
        ("four triple one 1111–1111–1111", "card", "4111 1111-1111-1111"),
        ("4111 1111 11one1 1111", "card", "4111 1111 1111 1111"),
        (
            "plus one two oh two five five five zero one four two",
            "phone",
            "+12025550142",
        ),
        ("+49 drei null FÜNF fünf fünf 0142", "phone", "+49 30555 0142"),
        ("+𝟏 ٢٠٢ ५५५ ⓪①④②", "phone", "+1 202 555 0142"),
    ],
)
def test_obfuscated_identifier_maps_to_source_span(written, kind, value):
    prefix = "ﬁrst\u200b\u200b… \N{TEST TUBE} one two [dot] then: "
    expected = (f"disguised_{kind}", len(prefix), len(prefix + written), value)
    assert findings(f"{prefix}{written}\u200b; bye") == [expected]


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. One of the two was at home, at least at one point in time.",
        "Look at example.org, or at www dot example dot org.",
        "At this point we stop, and at that point you start.",
        "Buy 3 @ 4.50 each, in version 1.2.3 dot something.",
        "Order 411111111111111 one more time.",
        "Order 411111111111111 I said, or 4111111111111 ill.",
        "Since 2019 at example.org; see index.html at example.org/docs, for 10%40 off, plus 12 more.",
    ],
)
def test_prose_has_no_false_positives(text):
    assert findings(text) == []


@settings(deadline=None)
@given(st.one_of(TEXTS, st.text()))
def test_normalized_characters_map_to_ordered_source_spans(text):
    normalized = HOMOGLYPHS(text)
    deobfuscated = deobfuscate(text)
    expected_spans = [
        (i, i + 1)
        for i, character in enumerate(text)
        for _ in plain_character(character)
    ]
    assert [
        normalized.source_span(i, i + 1) for i in range(len(normalized.text))
    ] == expected_spans
    spans = [deobfuscated.source_span(i, i + 1) for i in range(len(deobfuscated.text))]
    assert spans == sorted(spans) and all(
        0 <= start < end <= len(text) for start, end in spans
    )


@pytest.mark.parametrize(
    "unit",
    [*"a0 (\u200b", "1.", "a@", "+1", "one ", " at ", "a-", "-at", "one 1 ", "1o"],
)
def test_scans_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    findings(unit * 100_000 + " a@b.org")
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} ann (at) example.org", "en")]
    result_df = find_personal_data(
        with_clashing_columns(documents(spark, rows), "personal_data")
    )
    assert values(result_df, "personal_data.start") == [[]] * len(EDGE_CASE_ROWS) + [
        [len(LONG_TEXT) + 1]
    ]
    assert_clashing_columns_kept(result_df)
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_masking_preserves_surrounding_text(spark):
    texts = [None, "Écrire à ann [at] example.org, 192.0.2.1 ou zoé.b@example.org!"]
    masked_df = mask_personal_data(documents(spark, texts))
    assert values(masked_df, "text", "n_masked") == [
        ("", 0),
        ("Écrire à <EMAIL>, <IP> ou <EMAIL>!", 3),
    ]
