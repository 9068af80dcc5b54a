"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each daily partition needs a file regardless of row count, so write even small ones in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Loads repeat the same plans, and one load generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # RocksDB allows streaming state to exceed the executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

# Stacks of previous values for `overriding` to restore, keyed by session and setting name.
_saved_settings: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)
_saved_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("pulselake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings that have no per-query option in Spark.

    Contexts in different threads may overlap; the last one to exit restores the original values.
    """
    with _saved_settings_lock:
        for name, value in settings.items():
            _saved_settings[spark, name].append(spark.conf.get(name))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _saved_settings_lock:
            for name in settings:
                spark.conf.set(name, _saved_settings[spark, name].pop())
                if not _saved_settings[spark, name]:
                    del _saved_settings[spark, name]


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Every action runs to completion even if another fails; the first failure in submission order is then raised.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
