"""Cluster nights into sleep patterns by their sleep stage durations."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pulselake.functions.units import MILLIS_PER_MINUTE
from pulselake.models.staging import STAGE_MILLIS
from pulselake.storage.scratch import Scratch

STAGES = list(STAGE_MILLIS)
_SCALED_COLUMNS = [f"scaled_{stage}" for stage in STAGES]


@dataclass(frozen=True)
class SleepPatterns:
    """Each night's `cluster_no` and `distance` to its centroid, and each cluster's size and centroid in minutes."""

    nights: DataFrame
    clusters: list[Row]


def cluster_nights(
    sleeps: DataFrame, n_clusters: int = 4, n_init: int = 32, tolerance: float = 2e-3
) -> SleepPatterns:
    """Run k-means on the standardised stage durations of all non-nap sleeps.

    A single run misses a small, distant cluster about half the time, so `n_init` runs share the same
    passes over the data and the lowest-cost one is selected. A run has converged once an iteration
    reduces its sum of squared distances by less than the relative `tolerance`.
    """
    stage_minutes = [
        (F.col(millis_col) / MILLIS_PER_MINUTE).alias(stage)
        for stage, millis_col in STAGE_MILLIS.items()
    ]
    non_naps = sleeps.filter("nap IS NOT TRUE").select(
        F.expr("id AS sleep_id"), "user_id", *stage_minutes
    )
    nights = _standardise_features(
        Scratch(sleeps.sparkSession).keep(non_naps.dropna(subset=STAGES))
    )

    centroids = _fit_best_centroids(
        nights, _init_centroids(nights, n_clusters, n_init), tolerance
    )
    assignments = _assign_clusters(nights, centroids[None])
    means = [F.avg(name).alias(name) for name in (*STAGES, *_SCALED_COLUMNS)]
    cluster_stats = sorted(
        assignments.groupBy("cluster_no")
        .agg(F.count("*").alias("size"), *means)
        .collect()
    )
    for cluster in cluster_stats:
        centroids[cluster.cluster_no] = [cluster[name] for name in _SCALED_COLUMNS]

    distance = F.sqrt(F.expr(_squared_distance("centre"))).alias("distance")
    with_centroid = assignments.withColumn(
        "centre", _centroids_literal(centroids[None])[0][F.col("cluster_no")]
    )
    summaries = [
        Row(**{name: cluster[name] for name in ("cluster_no", "size", *STAGES)})
        for cluster in cluster_stats
    ]
    return SleepPatterns(
        with_centroid.select("sleep_id", "user_id", "cluster_no", distance), summaries
    )


def _standardise_features(nights: DataFrame) -> DataFrame:
    stats = nights.agg(
        *[F.struct(F.avg(stage), F.stddev_pop(stage)) for stage in STAGES]
    ).first()
    z_scores = [
        (F.col(stage) - mean) / std if std else F.lit(0.0)
        for stage, (mean, std) in zip(STAGES, stats)
    ]
    return nights.withColumns(dict(zip(_SCALED_COLUMNS, z_scores)))


def _init_centroids(nights: DataFrame, n_clusters: int, n_init: int) -> np.ndarray:
    """Seed all runs at once with k-means++: each pass samples one night per run, weighted by squared distance."""
    centroids = np.zeros((n_init, n_clusters, len(STAGES)))
    exponential_draw = -F.log(
        (F.shiftrightunsigned(F.xxhash64("sleep_id", "start", "drawn"), 11) + 1)
        / float(2**53)
    )
    for cluster_no in range(n_clusters):
        weight = F.col("squared") if cluster_no else F.lit(1.0)
        assignments = _assign_clusters(
            nights, centroids[:, : max(cluster_no, 1)]
        ).withColumn("drawn", F.lit(cluster_no))
        sample_exprs = [
            F.max_by(name, F.try_divide(weight, exponential_draw))
            for name in _SCALED_COLUMNS
        ]
        for run, *point in assignments.groupBy("start").agg(*sample_exprs).collect():
            centroids[run, cluster_no] = point
    return centroids


def _fit_best_centroids(
    nights: DataFrame, centroids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the lowest-cost centroids from Lloyd's algorithm, updating all unconverged runs in one aggregation."""
    costs = np.full(len(centroids), np.inf)
    active_runs = np.arange(len(centroids))
    while len(active_runs):
        clusters = _assign_clusters(nights, centroids[active_runs]).groupBy(
            "start", "cluster_no"
        )
        new_costs = np.zeros(len(active_runs))
        for run, cluster_no, cost, *mean in sorted(
            clusters.agg(F.sum("squared"), *map(F.avg, _SCALED_COLUMNS)).collect()
        ):
            centroids[active_runs[run], cluster_no] = mean
            new_costs[run] += cost
        is_improving = new_costs < (1 - tolerance) * costs[active_runs]
        costs[active_runs], active_runs = new_costs, active_runs[is_improving]
    return centroids[costs.argmin()]


def _assign_clusters(nights: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per night and run (`start`), with the nearest cluster and the `squared` distance to its centroid."""
    distance_exprs = [
        f"{_squared_distance(f'centres[{i}]')} AS to{i}"
        for i in range(centroids.shape[1])
    ]
    distance_cols = ", ".join(f"to{i}" for i in range(centroids.shape[1]))
    return (
        nights.select(
            "*", F.posexplode(_centroids_literal(centroids)).alias("start", "centres")
        )
        .selectExpr("* EXCEPT (centres)", *distance_exprs)
        .withColumn("squared", F.expr(f"least({distance_cols}, double('infinity'))"))
        .withColumn(
            "cluster_no",
            F.expr(f"int(array_position(array({distance_cols}), squared) - 1)"),
        )
    )


def _squared_distance(centroid_sql: str) -> str:
    return " + ".join(
        f"pow({name} - {centroid_sql}[{axis}], 2)"
        for axis, name in enumerate(_SCALED_COLUMNS)
    )


def _centroids_literal(centroids: np.ndarray) -> Column:
    """Encode the centroids as a single literal so that every iteration reuses the same generated code."""
    return F.from_json(
        F.lit(json.dumps(centroids.tolist())), "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
    )
