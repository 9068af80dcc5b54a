"""Tests for the ML models: holdout performance, data leakage, and degenerate inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulselake.analytics.recovery_model import predict_recovery
from pulselake.analytics.sleep_patterns import cluster_nights
from pulselake.analytics.sport_classifier import classify_sports
from pulselake.analytics.unusual_mornings import (
    PRIOR_MORNINGS,
    detect_morning_anomalies,
)
from pulselake.models.staging import STAGE_MILLIS
from pulselake.queries import analytics
from pulselake.sources.landing import Landing
from pulselake.sources.wearable import CYCLES, RECOVERIES, SLEEPS, WORKOUTS
from tests.builders import at, deliveries, make_delivery, values
from tests.odd_landing import write_edge_case_landing


@pytest.fixture(scope="module")
def landing(spark, data_root) -> Landing:
    return Landing(spark, str(data_root / "sf0.01"))


def test_recovery_model_beats_mean_baseline_without_label_leakage(landing):
    recoveries = landing.current(RECOVERIES)
    inputs = (landing.current(SLEEPS), landing.current(CYCLES))
    forecast = predict_recovery(recoveries, *inputs, analytics.HOLDOUT_START)
    predictions = forecast.predictions.toPandas()
    test = predictions[predictions.is_test]
    training = predictions[~predictions.is_test]
    rmses = [
        np.sqrt(np.mean((test.actual - y_pred) ** 2))
        for y_pred in (test.predicted, training.actual.mean())
    ]
    assert [forecast.test_rmse, forecast.baseline_rmse] == pytest.approx(rmses)
    assert rmses[0] < 0.75 * rmses[1]

    is_holdout = F.col("cycle_id").isin(test.cycle_id.tolist())
    altered_scores = F.when(is_holdout, 1.0).otherwise(F.col("recovery_score_value"))
    altered_df = recoveries.withColumn("recovery_score_value", altered_scores)
    refit = predict_recovery(altered_df, *inputs, analytics.HOLDOUT_START)
    assert values(refit.predictions, "cycle_id", "predicted") == values(
        forecast.predictions, "cycle_id", "predicted"
    )


@pytest.mark.parametrize(
    ("test_from", "expected"), [("2025-09-01", [None, None]), ("2025-09-02", [10, 10])]
)
def test_recovery_model_with_zero_or_one_training_example(spark, test_from, expected):
    in_bed = {"stage_summary": {"total_in_bed_time_milli": 1}}
    sleeps = [
        make_delivery(n, id=f"s{n}", start_time=at(f"2025-09-0{n}"), score=in_bed)
        for n in (1, 2)
    ]
    recoveries = [
        make_delivery(
            n, cycle_id=n, sleep_id=f"S{n}", score={"recovery_score": 10.0 * n}
        )
        for n in (1, 2, 3)
    ]
    tables = [
        deliveries(spark, *table)
        for table in ((RECOVERIES, recoveries), (SLEEPS, sleeps), (CYCLES, []))
    ]
    assert (
        values(predict_recovery(*tables, at(test_from)).predictions, "predicted")
        == expected
    )


def test_sport_classifier_beats_majority_baseline_without_label_leakage(landing):
    workouts = landing.current(WORKOUTS).where("score IS NOT NULL")
    result = classify_sports(workouts)
    test = result.predictions.where("split = 'test'").toPandas()
    assert result.test_accuracy == pytest.approx(
        (test.sport == test.predicted_sport).mean()
    )
    assert result.test_accuracy > result.baseline_accuracy + 0.5

    refit = classify_sports(
        workouts.withColumn("sport_name", F.expr("if(id < '3', 'chess', sport_name)"))
    )
    columns = ("workout_id", "predicted_sport")
    assert values(refit.predictions, *columns) == values(result.predictions, *columns)
    untrained = classify_sports(workouts.where("id < '3'"))
    assert set(values(untrained.predictions, "predicted_sport")) == {None}


def test_sport_classifier_supports_thousands_of_classes(spark):
    workouts = spark.range(24_000).selectExpr(
        "md5(string(id)) AS id",
        "concat('sport ', id % 3000) AS sport_name",
        "timestamp_seconds(0) AS start",
        "timestamp_seconds(3600) AS end",
        "int(id % 3000) AS workout_average_heart_rate",
        *[
            f"double(NULL) AS workout_{name}_meter"
            for name in ("distance", "altitude_gain")
        ],
    )
    assert classify_sports(workouts).test_accuracy > 0.95
    assert (
        len(
            set(
                values(
                    classify_sports(workouts, max_training_rows=50).predictions,
                    "predicted_sport",
                )
            )
        )
        <= 50
    )


def _best_multistart_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_sleep_clustering_cost_is_close_to_multistart_kmeans(spark, data_root, size):
    sleeps = Landing(spark, str(data_root / size)).current(SLEEPS)
    patterns = cluster_nights(sleeps)
    stages = list(STAGE_MILLIS.values())
    nights = patterns.nights.join(
        sleeps.selectExpr("id AS sleep_id", *stages), "sleep_id"
    ).toPandas()
    points = (nights[stages] - nights[stages].mean()) / nights[stages].std(ddof=0)
    distances = np.linalg.norm(
        points - points.groupby(nights.cluster_no).transform("mean"), axis=1
    )
    assert nights.distance.to_numpy() == pytest.approx(distances)
    assert (distances**2).sum() < 1.03 * _best_multistart_cost(points.to_numpy())
    assert {
        row.cluster_no: row.size for row in patterns.clusters
    } == nights.cluster_no.value_counts().to_dict()


@pytest.mark.parametrize(
    "rem_millis", [[], [5, 5], [0, 3_600_000, 3_600_000], [0, 0, 1000, 2000, 3000]]
)
def test_centroid_distance_is_zero_for_up_to_four_distinct_nights(spark, rem_millis):
    stages = {
        column.removeprefix("sleep_stage_"): 1 for column in STAGE_MILLIS.values()
    }
    rows = [
        make_delivery(
            n,
            id=str(n),
            score={"stage_summary": stages | {"total_rem_sleep_time_milli": rem}},
        )
        for n, rem in enumerate(rem_millis)
    ]
    nights = cluster_nights(deliveries(spark, SLEEPS, rows)).nights
    assert values(nights, "distance") == pytest.approx([0] * len(rows), abs=1e-9)


def _compute_verdicts(spark, mornings: list[tuple]):
    """Return anomaly results for (user, resting heart rate, skin temperature) rows, in input order."""
    rows = [
        make_delivery(
            n,
            cycle_id=n,
            user_id=user,
            score={"resting_heart_rate": hr, "skin_temp_celsius": skin_temp},
        )
        for n, (user, hr, skin_temp) in enumerate(mornings)
    ]
    results_df = detect_morning_anomalies(
        deliveries(spark, RECOVERIES, rows), deliveries(spark, SLEEPS, [])
    )
    return results_df.orderBy("cycle_id").collect()


def test_flags_multivariate_anomaly_when_individual_vitals_are_normal(spark):
    rng = np.random.default_rng(1)
    covariance = [[4, 0.36], [0.36, 0.04]]
    users = [user for user in range(20) for _ in range(50)]
    normal = [
        (user, *rng.multivariate_normal([50 + user, 33], covariance)) for user in users
    ]
    anomalous = [(user, 50 + user + 3.0, 33 - 0.3) for user in range(20)]
    results = _compute_verdicts(
        spark, [*normal, *anomalous, (0, 69.0, None), (99, 200.0, 40.0)]
    )
    assert sum(result.is_unusual for result in results[:1000]) <= 5
    assert all(
        result.is_unusual and abs(result.leading_z) < 2.5
        for result in results[1000:1020]
    )
    high_hr, new_user = results[-2:]
    assert (high_hr.signals_used, high_hr.leading_signal, high_hr.is_unusual) == (
        1,
        "resting_hr",
        True,
    )
    assert (new_user.signals_used, new_user.distance, new_user.is_unusual) == (
        0,
        None,
        None,
    )


def test_anomaly_distance_uses_leave_one_out_baseline(spark):
    points = np.random.default_rng(2).multivariate_normal(
        [50, 33], [[4, 0.2], [0.2, 0.04]], 12
    )
    expected = []
    for index, point in enumerate(points):
        others = np.delete(points, index, axis=0)
        shrunk_cov = np.average(
            [np.cov(others.T), np.cov(points.T)],
            axis=0,
            weights=[len(others) - 1, PRIOR_MORNINGS],
        )
        deviation = point - others.mean(axis=0)
        expected.append(
            np.sqrt(
                deviation
                @ np.linalg.solve(shrunk_cov * (1 + 1 / len(others)), deviation)
            )
        )
    results = _compute_verdicts(spark, [(1, *point) for point in points])
    assert [result.distance for result in results] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (analytics.recovery_score_model, "predicted"),
        (analytics.sport_classifier, "predicted_sport"),
        (analytics.sleep_pattern_clusters, "distance"),
        (analytics.unusual_morning_detection, "signals_used"),
    ],
)
def test_edge_case_rows_produce_non_null_outputs(spark, tmp_path, query, column):
    write_edge_case_landing(tmp_path, seed=2)
    outputs = values(query(spark, str(tmp_path)), column)
    assert outputs and None not in outputs
