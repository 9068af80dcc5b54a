"""Detect and redact credentials in documents.

Three regexes match known secret formats. Any other long run of key characters is flagged if it is
much more likely under a Markov model of random strings than under one of ordinary identifiers.
No shuffle is needed. Duplicate rows get identical results, and empty input produces empty output.
"""

import re
from bisect import bisect_right
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.llm.batches import broadcast_model, apply_text_udf
from pulselake.llm.columns import with_struct_fields
from pulselake.llm.markov import RandomnessModel

# Known secret formats, as (regex whose last group captures the secret, minimum secret length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KNOWN_KINDS = tuple(_SECRET_PATTERNS)
RANDOM_KIND = "random"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
        }
    )
)
_SPANS_DDL = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, value_start: INT>>"
_REDACTED_TYPE = pa.struct([("text", pa.string()), ("n_redacted", pa.int64())])


class Span(NamedTuple):
    """The span of a full match, such as 'token: ...'. The secret value runs from `value_start` to `end`."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_ratio: float = 10.0,
) -> DataFrame:
    """Add a `secrets` column holding an array of `Span` structs, with end-exclusive code point offsets.

    Spans are sorted by start, then by kind: assign, access, hex, random. Spans of different kinds may
    overlap, but a random span is never contained in another. Null or empty text yields an empty array.

    Args:
        min_length: Minimum length of a candidate string for the model to score it.
        min_ratio: Minimum log-likelihood ratio, in nats, to classify a candidate as random.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def scan_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                _find_secret_spans(text, model_broadcast.value, min_length, min_ratio)
                for text in texts
            ],
            _SPANS_TYPE,
        )

    return documents.withColumn("secrets", apply_text_udf(scan_batch, _SPANS_DDL))


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_ratio: float = 10.0,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret that `find_secrets` detects in `text` with `mask`, and add `n_redacted`.

    Assignments keep their key name, and overlapping secrets share one mask. Null text becomes an empty string.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def redact_batch(texts: list[str]) -> pa.Array:
        split_texts = [
            _split_around_secrets(
                text,
                _find_secret_spans(text, model_broadcast.value, min_length, min_ratio),
            )
            for text in texts
        ]
        return pa.array(
            [
                {"text": mask.join(parts), "n_redacted": len(parts) - 1}
                for parts in split_texts
            ],
            _REDACTED_TYPE,
        )

    return with_struct_fields(
        documents, apply_text_udf(redact_batch, "text STRING, n_redacted BIGINT")
    )


def _find_secret_spans(
    text: str, model: RandomnessModel, min_length: int, min_ratio: float
) -> list[Span]:
    spans = [
        Span(kind, *match.span(), match.start(match.lastindex))
        for kind, (pattern, min_secret_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_secret_length
    ]
    spans.sort(key=attrgetter("start"))
    starts = [span.start for span in spans]
    max_ends = [*accumulate((span.end for span in spans), max, initial=0)]
    for candidate in re.finditer(f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}", text):
        is_uncovered = (
            candidate.end() > max_ends[bisect_right(starts, candidate.start())]
        )
        if (
            is_uncovered
            and model.log_likelihood_ratio(candidate[0].rstrip("=")) >= min_ratio
        ):
            spans.append(Span(RANDOM_KIND, *candidate.span(), candidate.start()))
    return sorted(spans, key=attrgetter("start"))


def _split_around_secrets(text: str, spans: list[Span]) -> list[str]:
    """Return the substrings before, between and after the secret values."""
    parts, position = [], 0
    for span in sorted(spans, key=attrgetter("value_start")):
        if span.value_start >= position:
            parts.append(text[position : span.value_start])
        position = max(position, span.end)
    return [*parts, text[position:]]
