"""Small test corpora. All texts, credentials and addresses in these tests are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import final_plan, make_df, values

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ver ge keit ü ä tz pf lich".split(),
    "es": "ción ado ñ ue os as ll rr ez mente ó".split(),
}
# Names that collide with the operators' intermediate columns, plus two that require quoting.
CLASHING_COLUMNS = [
    *"_result _own_key _other_key _probe _block _possible _decision _loss _lines _class _digest _item _place".split(),
    *"_pieces _number _ids _calibration _before _lookup_key digest node size position line item bin row form".split(),
    "a.b",
    "c`d",
]


def words(seed: object, num_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def make_text(seed: object, num_words: int, lang: str = "en") -> str:
    return " ".join(words(seed, num_words, lang))


LONG_TEXT = "\n".join(make_text(("long", line), 15) for line in range(12_000))
EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\n\r\x0b\x0c", "de"),
    (4, make_text(4, 40), "en"),
    (4, make_text(4, 40), "en"),
    (4, make_text("another text under the same id", 40, "de"), "de"),
    (None, make_text("no id", 30, "es"), None),
    (None, None, None),
    (
        -5,
        "ÉCOLE İstanbul ΟΔΟΣ 東京 \N{TEST TUBE} e\N{COMBINING ACUTE ACCENT}\x00\xa0▁ <|endoftext|> it's 42",
        "es",
    ),
    (2**62, LONG_TEXT, "en"),
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from (doc_id, text, ...) tuples, or from plain strings, which are numbered from 0."""
    return make_df(
        spark,
        COLUMNS,
        [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ],
    )


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with intermediate columns and `output_columns`, each set to its own name."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in (*CLASHING_COLUMNS, *output_columns)]
    )


def assert_clashing_columns_kept(df: DataFrame) -> None:
    quoted_columns = [
        "`{}`".format(name.replace("`", "``")) for name in CLASHING_COLUMNS
    ]
    assert set(values(df, *quoted_columns)) == {tuple(CLASHING_COLUMNS)}


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", final_plan(df))


def in_order(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_hash(text: str) -> int:
    """Compute the reference 64-bit hash of a word or k-gram: a polynomial hash followed by the SplitMix64 finaliser."""
    value = 0
    for character in reversed(text):
        value = (value + ord(character) + 1) * 0x9E3779B97F4A7C15 % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31
