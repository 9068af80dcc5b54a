"""Detect and mask personal data (PII), including obfuscated forms such as 'ann [at] example dot org'.

Detection runs twice: on the raw text, and after transducers have normalized homoglyphs and
spelled-out digits and symbols. Matches found only by the second pass are mapped back to source
offsets. No shuffle is needed: duplicate rows get identical results, and empty input gives empty output.
"""

import re
from bisect import bisect_right
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.llm.batches import apply_text_udf
from pulselake.llm.columns import with_struct_fields
from pulselake.llm.disguises import deobfuscate
from pulselake.llm.identifiers import find_identifiers

PLAIN_KINDS = ("email", "ip", "card", "phone")
OBFUSCATED_PREFIX = "disguised_"
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
        }
    )
)
_FINDINGS_DDL = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, value: STRING>>"
_MASKED_TYPE = pa.struct({"text": pa.string(), "n_masked": pa.int64()})
_TOP_LEVEL_DOMAIN = re.compile(r"\.[a-z]{2,}$")


class Finding(NamedTuple):
    """An identifier's span in the source text and its deobfuscated `value`."""

    kind: str
    start: int
    end: int
    value: str


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a `personal_data` array of `Finding` structs. Offsets are in code points, with an exclusive end.

    Findings are sorted by start, then by kind: email, ip, card, phone, then the same kinds prefixed with 'disguised_'.
    They may overlap, but an obfuscated finding is never contained in a plain one. Null or empty text has no findings.
    """
    findings_col = apply_text_udf(
        lambda texts: pa.array([*map(findings, texts)], _FINDINGS_TYPE), _FINDINGS_DDL
    )
    return documents.withColumn("personal_data", findings_col)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each `find_personal_data` match in `text` with a tag such as '<EMAIL>', and add `n_masked`.

    Overlapping findings share the first one's tag. All other characters are preserved, and null text becomes empty.
    """
    masked_col = apply_text_udf(
        lambda texts: pa.array([*map(_mask_text, texts)], _MASKED_TYPE),
        "text STRING, n_masked BIGINT",
    )
    return with_struct_fields(documents, masked_col)


def findings(text: str) -> list[Finding]:
    """Return the plain and obfuscated identifiers in a text."""
    by_start = attrgetter("start")
    plain = [
        Finding(kind, start, end, text[start:end])
        for kind, start, end in find_identifiers(text)
    ]
    plain.sort(key=by_start)
    running_max_end = [*accumulate((finding.end for finding in plain), max, initial=0)]
    normalized, obfuscated = deobfuscate(text), []
    for kind, *span in find_identifiers(normalized.text):
        value, (start, end) = normalized.text[slice(*span)], normalized.source_span(
            *span
        )
        is_new = end > running_max_end[bisect_right(plain, start, key=by_start)]
        # Require a top-level domain: a price such as '3 @ 4.50' looks like an email once spaces are removed.
        if is_new and (kind != "email" or _TOP_LEVEL_DOMAIN.search(value)):
            obfuscated.append(Finding(OBFUSCATED_PREFIX + kind, start, end, value))
    return sorted([*plain, *obfuscated], key=by_start)


def _mask_text(text: str) -> tuple[str, int]:
    parts, position = [], 0
    for finding in findings(text):
        if finding.start >= position:
            parts += [
                text[position : finding.start],
                f"<{finding.kind.removeprefix(OBFUSCATED_PREFIX).upper()}>",
            ]
        position = max(position, finding.end)
    return "".join([*parts, text[position:]]), len(parts) // 2
