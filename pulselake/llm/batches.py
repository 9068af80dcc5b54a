"""Helpers for running Python UDFs over full texts with bounded memory."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.columns import whole_text

# Small enough for one slice's working arrays to fit in the CPU cache.
_BYTES_PER_SLICE = 128 * 1024


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, columns: Sequence[str] = ("text",)
) -> Column:
    """Apply `func`, which takes one list of texts per column, as an Arrow UDF returning `return_type`.

    Arrow batches are sliced at row boundaries, so `func` holds one slice and at most one long text at a
    time. The UDF is marked nondeterministic so that Spark does not inline it into filters and run it twice.
    """

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.flatten()
            slice_ids = (
                np.cumsum(sum(pc.binary_length(column).to_numpy() for column in texts))
                // _BYTES_PER_SLICE
            )
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
            ):
                yield func(*[column[start:stop].to_pylist() for column in texts])

    return apply.asNondeterministic()(F.struct(*map(whole_text, columns)))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its class definition, so executors do not need this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow ListArray with one list per input array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows)
    )
