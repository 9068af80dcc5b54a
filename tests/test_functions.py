"""Tests for column expressions, checked against known values and Python's own parsers."""

import json
import random
import struct
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pulselake.functions import units
from pulselake.functions.payloads import is_json_object
from pulselake.functions.text import surrogate_key
from pulselake.functions.times import (
    instant_text,
    parse_instant,
    previous_utc_day,
    utc_day,
    utc_week,
)
from tests.builders import at, make_df, values


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, sql_type: str, inputs) -> list:
        df = make_df(spark, f"n INT, x {sql_type}", list(enumerate(inputs)))
        return [
            result
            for _, result in values(df.select("n", column_fn(F.col("x")).alias("y")))
        ]

    return evaluate_expression


def test_parse_instant_accepts_only_timezone_aware_timestamps_and_plain_dates(evaluate):
    cases = {
        "2025-09-01T07:00:00.120Z": at("2025-09-01T07:00:00.12"),
        "2025-09-01T07:00:00+02:00": at("2025-09-01T05:00"),
        "2025-09-01T07:00:00-0330": at("2025-09-01T10:30"),
        "2025-09-01T07:00Z": at("2025-09-01T07:00"),
        "2025-09-01": at("2025-09-01"),
        **dict.fromkeys(
            [
                "",
                "unknown",
                "2025",
                "2025-09-01T07:00:00",
                "2025-02-30",
                "2025-09-01\n",
                "now",
                None,
            ]
        ),
    }
    assert evaluate(parse_instant, "STRING", cases) == list(cases.values())


def test_key_timestamps_are_formatted_in_utc_without_trailing_zeros(evaluate):
    # The last two have the same wall-clock time in the session time zone.
    cases = [
        "2025-09-01 07:00:00.12",
        "1969-12-31 23:59:59.000001",
        "2025-11-02 04:00:00",
        "2025-11-02 05:00:00",
    ]
    assert evaluate(instant_text, "TIMESTAMP", map(at, cases)) == [
        f"{text}+00" for text in cases
    ]


def test_day_and_week_truncation_uses_utc(evaluate):
    timestamps = [
        at("2025-09-01T00:00"),
        at("2025-08-31T23:59:59.999999"),
        at("1969-12-31T23:59:59.5"),
    ]
    assert list(map(str, evaluate(utc_day, "TIMESTAMP", timestamps))) == [
        "2025-09-01",
        "2025-08-31",
        "1969-12-31",
    ]
    assert list(map(str, evaluate(utc_week, "TIMESTAMP", timestamps))) == [
        "2025-09-01",
        "2025-08-25",
        "1969-12-29",
    ]


def test_previous_day_uses_utc():
    assert previous_utc_day(datetime.fromisoformat("2025-09-02T01:00+03:00")) == (
        at("2025-08-31"),
        at("2025-09-01"),
    )


def test_minute_rounding_differs_between_layers(evaluate):
    millis = [30_000, 90_000, 150_000, -90_000, None]
    assert evaluate(lambda x: units.to_whole_minutes(x, 60_000), "BIGINT", millis) == [
        0,
        1,
        2,
        -1,
        None,
    ]
    assert evaluate(units.nearest_minutes, "BIGINT", millis) == [0, 2, 2, -2, None]
    micros = [
        28_799_400_000,
        28_799_600_000,
        59_500_000,
        59_499_999,
        -59_500_000,
        -90_000_000,
    ]
    assert evaluate(units.minutes_of_rounded_seconds, "BIGINT", micros) == [
        479,
        480,
        1,
        0,
        -1,
        -1,
    ]


def test_surrogate_key_keeps_separators_for_null_parts(evaluate):
    def build_key(user_id):
        return surrogate_key(user_id, F.lit("na"), F.lit("na"))

    expected = ["abd84945283634bcf3112a1e640dc0fb", "86461331a264285dc022ef97b28142b2"]
    assert evaluate(build_key, "STRING", ["self", None]) == expected


def _is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_is_json_object_matches_strict_parser(evaluate):
    # Synthetic payloads, deliberately truncated and corrupted.
    valid_json = '{"records": [{"id": 1, "note": "a \\"b\\" \\u00e9", "x": [1.5e3, -0, null, true]}], "next": {}}'
    payloads = [valid_json[:length] for length in range(len(valid_json) + 1)]
    payloads += [
        valid_json + suffix for suffix in (" ", "x", "}", "]", ",{}", "{}", "] [{")
    ]
    payloads += [
        "[]",
        "[{}]",
        "null",
        "1",
        '""',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        "{a: 1}",
    ]
    payloads += [
        '{"id": "a", "__last__": true}',
        '{},{"__last__":true}] junk',
        '{"": [1]}',
        '{},{"":"0"}]} junk',
    ]
    rng = random.Random(2)
    for _ in range(3000):
        pos = rng.randrange(len(valid_json))
        payloads.append(
            valid_json[:pos]
            + rng.choice("{}[]\",:\\'0 e-.")
            + valid_json[pos + rng.randint(0, 1) :]
        )
    actual = evaluate(is_json_object, "STRING", payloads)
    assert [
        payload
        for payload, is_valid in zip(payloads, actual)
        if is_valid != _is_json_object(payload)
    ] == []
    assert evaluate(is_json_object, "STRING", [None]) == [False]
