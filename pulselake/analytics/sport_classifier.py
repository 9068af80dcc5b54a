"""Predict the sport for unlabelled workouts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pulselake.functions.text import normalize_text
from pulselake.functions.times import elapsed_micros
from pulselake.operators.sampling import bounded_sample
from pulselake.storage.scratch import Scratch

# Features that are roughly normally distributed within a sport and carry complementary information.
_FEATURES = {
    "duration": "ln(seconds)",
    "heart_rate": "double(workout_average_heart_rate)",
    "speed": "ln(workout_distance_meter / seconds + 0.01)",
    "climb_rate": "ln(workout_altitude_gain_meter * 3600 / seconds + 1)",
}
_MIN_VARIANCE = 0.01
_MAX_SCORES_PER_BATCH = 2**20


@dataclass(frozen=True)
class SportPredictions:
    """A `predicted_sport` per workout, with the test accuracy of the model and of a majority-class baseline."""

    predictions: DataFrame
    test_accuracy: float | None
    baseline_accuracy: float | None


def classify_sports(
    workouts: DataFrame, max_training_rows: int = 200_000
) -> SportPredictions:
    """Train on labelled, scored workouts and predict each workout's sport. Ids starting with 0, 1 or 2 are held out.

    The model is Gaussian naive Bayes, fitted in a single aggregation. Unlike MLlib's implementation,
    it treats a missing feature as evidence: yoga, for example, has no distance.

    Sport names are free text, so model size is bounded by training on a deterministic sample of at most
    `max_training_rows` workouts. Any sport in that sample can be predicted.
    """
    split_sql = "CASE WHEN sport IS NULL THEN 'unlabelled' WHEN id RLIKE '^[012]' THEN 'test' ELSE 'train' END"
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    examples = Scratch(workouts.sparkSession).keep(
        workouts.where("end > start")
        .withColumns(
            {
                "sport": normalize_text("sport_name"),
                "seconds": elapsed_micros("start", "end") / 1e6,
            }
        )
        .selectExpr(
            "id AS workout_id", "sport", f"{split_sql} AS split", *feature_exprs
        )
    )
    class_stats = _compute_class_stats(
        bounded_sample(
            examples.where("split = 'train'"), "workout_id", max_training_rows
        )
    )
    prediction = _predict_sport(class_stats) if class_stats else F.expr("string(NULL)")
    predictions = examples.withColumn("predicted_sport", prediction).drop(*_FEATURES)
    majority_class = F.lit(class_stats[0].sport if class_stats else None)
    accuracy_exprs = [
        F.avg((F.col("sport") == predicted).cast("int"))
        for predicted in (F.col("predicted_sport"), majority_class)
    ]
    return SportPredictions(
        predictions, *predictions.where("split = 'test'").agg(*accuracy_exprs).first()
    )


def _compute_class_stats(train_df: DataFrame) -> list[Row]:
    """Return each sport's row count and per-feature count, mean and variance, most frequent sport first."""
    agg_funcs = {"counts": F.count, "means": F.avg, "variances": F.var_pop}
    class_stats = train_df.groupBy("sport").agg(
        F.count("*").alias("size"),
        *[
            F.array(*[F.zeroifnull(agg_func(x)) for x in _FEATURES]).alias(name)
            for name, agg_func in agg_funcs.items()
        ],
    )
    return class_stats.orderBy(F.desc("size"), "sport").collect()


def _predict_sport(class_stats: list[Row]) -> Column:
    labels, class_sizes, counts, means, variances = map(np.array, zip(*class_stats))
    # Add one pseudo-observation of the pooled variance per sport to avoid overconfidence on rare classes.
    weights = counts / np.maximum(counts.sum(axis=0), 1)
    means = np.where(counts > 0, means, (weights * means).sum(axis=0))
    variances = (counts * variances + (weights * variances).sum(axis=0)) / (
        counts + 1
    ) + _MIN_VARIANCE
    presence_probs = (counts + 1) / (class_sizes[:, None] + 2)

    def predict_batch(features: np.ndarray) -> np.ndarray:
        scores = np.log(class_sizes)
        for value, mean, variance, p_present in zip(
            features.T, means.T, variances.T, presence_probs.T
        ):
            log_density = (
                -(np.log(variance) + (value[:, None] - mean) ** 2 / variance) / 2
            )
            scores = scores + np.where(
                np.isnan(log_density),
                np.log(1 - p_present),
                np.log(p_present) + log_density,
            )
        return labels[scores.argmax(axis=1)]

    @F.pandas_udf("string")
    def predict_udf(features: pd.DataFrame) -> pd.Series:
        batches = np.array_split(
            features.to_numpy(float),
            len(features) * len(labels) // _MAX_SCORES_PER_BATCH + 1,
        )
        return pd.Series(np.concatenate([predict_batch(batch) for batch in batches]))

    return predict_udf(F.struct(*_FEATURES))
