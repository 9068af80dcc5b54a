"""Read landing tables as file streams."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pulselake.session import overriding, run_concurrently
from pulselake.sources.landing import SCHEMAS, Landing
from pulselake.storage.scratch import scratch_folder

logger = logging.getLogger(__name__)

StreamJob = Callable[..., DataStreamWriter]


def read_stream(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, using the declared schema of the landing `table`.

    `options` are passed to Spark's file source. Use `maxBytesPerTrigger` to limit the micro-batch size.
    """
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> int:
    """Process all data available since the checkpoint, then stop. Return the number of rows dropped by watermarks."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    dropped_by_batch, terminated = {}, False
    while not terminated:
        # Spark retains progress only for recent micro-batches, so poll it while the query runs.
        terminated = query.awaitTermination(timeout=10)
        for progress in query.recentProgress:
            dropped_by_batch[progress.batchId] = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
    if total_dropped := sum(dropped_by_batch.values()):
        logger.warning("%d rows landed too late and were dropped", total_dropped)
    return total_dropped


def state_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager:
    """Set the state partition count for streams started on a new checkpoint within the block.

    The count is fixed for the life of the checkpoint. Spark never coalesces state partitions and commits
    each one after every micro-batch, so the high counts that suit batch jobs slow a stream down badly.
    One partition per core at the stream's maximum allocation is enough.
    """
    return overriding(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def replay(
    landing: Landing,
    tables: Sequence[str],
    batch_filters: Sequence[Column],
    job: StreamJob,
) -> None:
    """Backfill a streaming job from existing landing tables.

    Each condition in `batch_filters` selects the next batch of input rows. The job receives one
    stream per table, stops after each batch and resumes from its checkpoint.
    """
    spark = landing.spark
    staging_dir = scratch_folder(landing.spark)
    for condition in batch_filters:
        writers = {
            table: landing.table(table).filter(condition).write.mode("append")
            for table in tables
        }
        run_concurrently(
            spark,
            [
                partial(writer.parquet, f"{staging_dir}/{table}")
                for table, writer in writers.items()
            ],
        )
        streams = [
            read_stream(spark, f"{staging_dir}/{table}", table) for table in tables
        ]
        run_available_now(job(*streams), f"{staging_dir}/checkpoint")
