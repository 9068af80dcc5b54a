"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every k-gram of a text is hashed, and the minimum of each sliding window of hashes is selected.
Selection depends only on the window, so two texts with a common substring of `window + gram - 1` code
points share a hash, whose positions locate the match. Matches shorter than `gram` code points are never detected.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm import stretches
from pulselake.llm.batches import to_list_array, apply_text_udf
from pulselake.llm.columns import with_struct_fields
from pulselake.llm.hashing import RollingHash, code_points

_FINGERPRINT_DDL = "STRUCT<hashes: ARRAY<BIGINT>, positions: ARRAY<INT>>"
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. About 2 in every `window` + 1 hashes are selected."""

    gram: int = 16
    window: int = 49

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's selected hashes and the start positions of their k-grams."""
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        gram_size = min(self.gram, len(text))
        window_size = min(self.window, len(text) - gram_size + 1)
        hashes, positions, last_position = [], [], -1
        for chunk in stretches.iter_overlapping_slices(
            len(text), gram_size + window_size - 2
        ):
            gram_hashes = RollingHash(code_points(text[chunk])).grams(gram_size)
            minima = rightmost_minima(gram_hashes, window_size)
            # Skip duplicates: windows on either side of a chunk boundary may select the same hash.
            selected = minima[minima > last_position - chunk.start]
            last_position = chunk.start + int(minima[-1])
            hashes.append(gram_hashes[selected])
            positions.append(selected + chunk.start)
        return np.concatenate(hashes).view(np.int64), np.concatenate(positions)


def rightmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the window minima, comparing the upper 32 bits. Ties go to the rightmost."""
    # Pack the inverted position into the lower 32 bits, so a plain minimum both breaks ties and carries its index.
    packed = (hashes | _LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        packed = np.minimum(packed[:-step], packed[step:])
        width = width + step
    distinct_minima = np.append(packed[:1], packed[1:][packed[1:] != packed[:-1]])
    return (~distinct_minima & _LOW_32_MASK).astype(np.int32)


def with_fingerprints(
    documents_df: DataFrame,
    columns: Mapping[str, str] | None = None,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Add the `fingerprint` of each `text`: a struct of `hashes` and their `positions`, in code points.

    Identical texts have identical fingerprints. A null or empty text has an empty fingerprint, and a
    text shorter than one window has a single hash. Requires no shuffle.

    Args:
        columns: Mapping of text column to output column, to fingerprint other or multiple columns in one pass.
    """
    columns = dict(columns or {"text": "fingerprint"})

    def fingerprint_column(texts: list[str]) -> pa.Array:
        hashes, positions = zip(*map(config.select, texts))
        return pa.StructArray.from_arrays(
            [to_list_array(hashes), to_list_array(positions)], ["hashes", "positions"]
        )

    def fingerprint_batch(*text_columns: list[str]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [*map(fingerprint_column, text_columns)], [*columns.values()]
        )

    return_schema = ", ".join(
        f"`{name}` {_FINGERPRINT_DDL}" for name in columns.values()
    )
    return with_struct_fields(
        documents_df, apply_text_udf(fingerprint_batch, return_schema, [*columns])
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hashes. Returns 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hashes"], right["hashes"]))
        ),
        F.lit(1.0),
    )


def matches(left: Column, right: Column) -> Column:
    """Return the first occurrence of each shared hash in both texts, as `position` and `other_position`."""

    def find_first_position(fingerprint: Column, shared_hash: Column) -> Column:
        return F.element_at(
            fingerprint["positions"],
            F.array_position(fingerprint["hashes"], shared_hash).cast("int"),
        )

    return F.transform(
        F.array_intersect(left["hashes"], right["hashes"]),
        lambda shared_hash: F.struct(
            find_first_position(left, shared_hash).alias("position"),
            find_first_position(right, shared_hash).alias("other_position"),
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated 'position:hash' pairs, with hashes in hexadecimal."""
    pairs = F.zip_with(
        fingerprint["positions"],
        fingerprint["hashes"],
        lambda pos, hash_value: F.concat_ws(":", pos, F.hex(hash_value)),
    )
    return F.array_join(pairs, ",")
