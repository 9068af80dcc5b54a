"""Integer-quantised embeddings with exact inner products at any magnitude."""

from collections.abc import Sequence
from math import floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT64_INFO = np.iinfo(np.int64)


def filter_valid_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `vec_id`, `embedding` and `extra_cols` from rows with a non-null id and a non-null, finite vector."""
    all_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return vectors.filter(F.isnotnull("vec_id") & all_finite).select(
        F.col("vec_id").cast("long"), "embedding", *extra_cols
    )


def quantise(
    embeddings: pa.Array | pa.ChunkedArray, scale: int, min_width: int = 0
) -> np.ndarray:
    """Pad the embeddings with `to_padded_matrix` and quantise each component x to floor(`scale` * x).

    The result holds doubles if every inner product of two such rows is exact, and Python integers otherwise.
    """
    matrix = to_padded_matrix(embeddings, min_width).astype(np.float64)
    if (float(np.abs(matrix).max(initial=0)) * scale + 1) * matrix.shape[
        1
    ] ** 0.5 < 2**26:
        return np.floor(matrix * scale)
    return np.frompyfunc(
        lambda x: int(x) * scale if x.is_integer() else floor(x * scale), 1, 1
    )(matrix)


def inner_products(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the exact inner product of `vector` with each row of `matrix`. Both must come from `quantise`."""
    if object not in (matrix.dtype, vector.dtype):
        return (matrix @ vector).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(matrix) @ to_python_int(vector)


def to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert Arrow lists to the rows of a zero-padded matrix with at least `min_width` columns."""
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def max_dimension(*columns: pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the given columns, with a minimum of 1."""
    return max(pc.max(pc.list_value_length(column)).as_py() or 1 for column in columns)


def clamp_score(score: int) -> tuple[int, int]:
    """Clamp a score to the int64 range, returning the clamped `score` and the sign of the overflow (`excess`)."""
    clamped = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
    return clamped, (score > clamped) - (score < clamped)


def ranking_order() -> Sequence[Column]:
    """Return the sort order for results: score descending, then `vec_id` ascending."""
    return [F.desc("score"), F.desc("excess"), F.asc("vec_id")]


def checked_score() -> Column:
    """Return the `score` column, failing the job if a score overflows 64 bits."""
    message = F.concat(
        F.lit("the score of vector "), "vec_id", F.lit(" does not fit 64 bits")
    )
    return F.when(F.col("excess") == 0, F.col("score")).otherwise(
        F.raise_error(message)
    )
