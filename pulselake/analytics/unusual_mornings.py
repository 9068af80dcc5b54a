"""Per-user multivariate anomaly detection on morning vitals, e.g. to flag illness or overtraining."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.lookup import lookup_join, salted_join
from pulselake.storage.scratch import Scratch

# Heart-rate variability is skewed, so it is log-transformed.
SIGNALS = {
    "resting_hr": "recovery_resting_heart_rate",
    "hrv_rmssd": "ln(recovery_hrv_rmssd_milli)",
    "spo2_pct": "recovery_spo2_percentage",
    "skin_temp_celsius": "recovery_skin_temp_celsius",
    "respiratory_rate": "nullif(sleep_respiratory_rate, 0)",
}
MIN_BASELINE_MORNINGS = 7
# Weight of the pooled within-user covariance prior, as an equivalent number of the user's own mornings.
PRIOR_MORNINGS = 20
# The 99.9th percentile of the chi-squared distribution with 1 to 5 degrees of freedom.
_CHI_SQUARED_THRESHOLDS = np.array([10.828, 13.816, 16.266, 18.467, 20.515])
_SIGNAL_PAIRS = list(combinations_with_replacement(SIGNALS, 2))
_MIN_EIGENVALUE = 0.05
_MIN_VARIANCE = 1e-9


def detect_morning_anomalies(recoveries: DataFrame, sleeps: DataFrame) -> DataFrame:
    """Score each morning by its Mahalanobis `distance` from the same user's other mornings.

    A user's baseline is a mean and a covariance matrix, fitted in one aggregation and shrunk toward
    the pooled covariance. Only signals measured that morning and on at least seven others are scored.
    `signals_used` counts them; if there are none, `is_unusual` is null. `leading_signal` is the signal
    with the largest absolute z-score, and `leading_z` is its z-score.

    The baseline is fitted twice. The second pass excludes the anomalies found by the first,
    so that one extreme outlier does not mask milder ones.
    """
    scratch = Scratch(recoveries.sparkSession)
    respiratory_rates = sleeps.selectExpr(
        "id AS sleep_id", "user_id", "sleep_respiratory_rate"
    )
    mornings = scratch.keep(
        lookup_join(
            recoveries.where("user_id IS NOT NULL"),
            respiratory_rates,
            ["sleep_id", "user_id"],
        )
        .selectExpr(
            "cycle_id",
            "user_id",
            "measured_at",
            *[f"{sql} AS {name}" for name, sql in SIGNALS.items()],
        )
        .dropna(how="all", subset=list(SIGNALS))
    )
    initial_scores = _fit_and_score(
        mornings.withColumn("ordinary", F.lit(True)), scratch
    )
    labeled = scratch.keep(
        initial_scores.selectExpr(
            *mornings.columns, "is_unusual IS NOT TRUE AS ordinary"
        )
    )
    return _fit_and_score(labeled, scratch).drop(*SIGNALS, "ordinary")


def _fit_and_score(mornings: DataFrame, scratch: Scratch) -> DataFrame:
    """Fit each user's baseline on the rows flagged `ordinary`, then score all mornings against it."""
    baselines = scratch.keep(
        mornings.where("ordinary")
        .groupBy("user_id")
        .agg(
            F.array(*[F.avg(name) for name in SIGNALS]).alias("means"),
            F.array(*[F.regr_count(a, b) for a, b in _SIGNAL_PAIRS]).alias("counts"),
            F.array(*[F.zeroifnull(F.regr_sxy(a, b)) for a, b in _SIGNAL_PAIRS]).alias(
                "scatter"
            ),
        )
    )
    deviations = F.array(
        *[F.col(name) - F.col("means")[i] for i, name in enumerate(SIGNALS)]
    )
    moments = [
        F.coalesce(name, F.array_repeat(F.lit(0), len(_SIGNAL_PAIRS)))
        for name in ("counts", "scatter")
    ]
    return (
        salted_join(mornings, baselines, "user_id", spread_by="cycle_id")
        .withColumn(
            "verdict",
            _make_anomaly_scorer(_pooled_covariance(baselines))(
                deviations, "ordinary", *moments
            ),
        )
        .select(*mornings.columns, "verdict.*")
    )


def _pooled_covariance(baselines: DataFrame) -> np.ndarray:
    exprs = [
        f"sum(scatter[{i}]) / greatest(sum(greatest(counts[{i}] - 1, 0)), 1)"
        for i in range(len(_SIGNAL_PAIRS))
    ]
    return _to_symmetric_matrices(
        np.array([baselines.selectExpr(*exprs).first()], dtype=float)
    )[0]


def _to_symmetric_matrices(upper_triangles: np.ndarray) -> np.ndarray:
    rows, columns = np.triu_indices(len(SIGNALS))
    matrices = np.zeros((len(upper_triangles), len(SIGNALS), len(SIGNALS)))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    return matrices


def _outer_products(vectors: np.ndarray) -> np.ndarray:
    return vectors[:, :, None] * vectors[:, None, :]


def _make_anomaly_scorer(pooled_cov: np.ndarray):
    @F.pandas_udf(
        "signals_used INT, distance DOUBLE, leading_signal STRING, leading_z DOUBLE, is_unusual BOOLEAN"
    )
    def score(
        deviations: pd.Series,
        is_inlier: pd.Series,
        pair_counts: pd.Series,
        scatters: pd.Series,
    ) -> pd.DataFrame:
        deviation = np.stack(deviations).astype(float)
        measured = ~np.isnan(deviation)
        in_baseline = measured & is_inlier.to_numpy()[:, None]
        counts = _to_symmetric_matrices(np.stack(pair_counts)) - _outer_products(
            in_baseline
        )
        n_baseline = np.einsum("nii->ni", counts)
        used = measured & (n_baseline >= MIN_BASELINE_MORNINGS)

        # Leave-one-out: remove the morning from its own baseline and account for uncertainty in the remaining mean.
        inflation = np.sqrt(1 + 1 / np.maximum(n_baseline, 1))
        deviation = np.where(used, deviation, 0.0) * np.where(
            in_baseline, inflation, 1 / inflation
        )
        scatter = _to_symmetric_matrices(np.stack(scatters)) - _outer_products(
            deviation * in_baseline
        )
        covariance = (scatter + PRIOR_MORNINGS * pooled_cov) / (
            counts - 1 + PRIOR_MORNINGS
        )
        stddev = np.sqrt(np.maximum(np.einsum("nii->ni", covariance), _MIN_VARIANCE))
        z = deviation / stddev
        correlation = np.where(
            _outer_products(used),
            covariance / _outer_products(stddev),
            np.eye(len(SIGNALS)),
        )

        # Pairwise covariances use different rows, so the matrix may not be positive definite. Clip its eigenvalues.
        eigvals, eigvecs = np.linalg.eigh(correlation)
        distance_sq = (
            np.einsum("nij,ni->nj", eigvecs, z) ** 2
            / np.maximum(eigvals, _MIN_EIGENVALUE)
        ).sum(axis=1)
        # Hotelling's correction raises the threshold because the covariance is estimated.
        threshold = _CHI_SQUARED_THRESHOLDS[used.sum(axis=1) - 1]
        dof = n_baseline.max(axis=1) - 1 + PRIOR_MORNINGS
        threshold = threshold * (1 + (threshold + used.sum(axis=1)) / (2 * dof))
        leading_idx = np.abs(z).argmax(axis=1)
        results = {
            "distance": np.sqrt(distance_sq),
            "leading_signal": np.array(list(SIGNALS))[leading_idx],
            "leading_z": z[np.arange(len(z)), leading_idx],
            "is_unusual": pd.array(distance_sq > threshold, "boolean"),
        }
        return (
            pd.DataFrame(results)
            .where(pd.Series(used.any(axis=1)), axis=0)
            .assign(signals_used=used.sum(axis=1))
        )

    return score
