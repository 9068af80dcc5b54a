"""Intermediate results, written under `spark.checkpoint.dir` so that they outlive any executor."""

import os
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pulselake.storage.paths import DATA_FILES_ONLY_OPTIONS

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the session's shared checkpoint directory.

    If no checkpoint directory is set, fall back to the warehouse directory, which must be shared. Local
    sessions can override this fallback with the PULSELAKE_LOCAL_SCRATCH environment variable.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if sc.master.partition("[")[0] == "local":
            root = os.environ.get("PULSELAKE_LOCAL_SCRATCH", root)
        elif root.startswith("file:"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return f"{root.rstrip('/')}/pulselake-{uuid4().hex}"


class Scratch:
    """A temporary directory for results that a job reuses, or whose lineage it needs to truncate.

    Unlike `checkpoint()`, Parquet supports column pruning and gives the planner accurate size
    statistics. When used as a context manager, the directory is deleted on exit.
    Otherwise it is retained, because DataFrames returned to the caller still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark)
        if (exit_stack := _cleanup_stack.get()) is not None:
            exit_stack.push(self)

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        location = f"{self._folder}/{uuid4().hex}"
        df.write.options(**DATA_FILES_ONLY_OPTIONS).partitionBy(*partition_by).parquet(
            location
        )
        return self._spark.read.schema(df.schema).parquet(location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        scratch_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        scratch_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete every `Scratch` this thread created in the block. All results must be written by then."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield
