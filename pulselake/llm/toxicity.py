"""Detect toxic documents with a convolutional classifier and per-language thresholds.

Scores depend only on the text. Thresholds vary by language because the classifier is less confident
on languages with less training data. It is also overconfident on its own training texts, so
threshold calibration uses out-of-fold scores for those.

Labels are rows of `doc_id` and `toxic` (0 or 1). Rows with null or invalid values are ignored,
and a document with conflicting labels is treated as toxic.
"""

from dataclasses import dataclass, replace
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pulselake.llm.batches import broadcast_model, apply_text_udf
from pulselake.llm.bloom import BlockedBloomFilter
from pulselake.llm.columns import unique_column_name, whole_text, with_lookup_match
from pulselake.llm.text_cnn import CnnConfig, TextCnn
from pulselake.operators.frames import union_all
from pulselake.operators.lookup import lookup_join
from pulselake.operators.sampling import bounded_sample
from pulselake.storage.scratch import Scratch

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 1000
_CROSS_SCORES_SCHEMA = pa.schema({"digest": pa.int64(), "cross_score": pa.float64()})


@dataclass(frozen=True)
class TrainingSample:
    """Training rows (`text`, `digest`, `toxic`) and the prior odds of the toxic class across all labels."""

    rows: list[Row]
    prior_odds: float

    def fit(self, config: CnnConfig = CnnConfig()) -> TextCnn:
        """Train the classifier. It always predicts 0 if the sample is empty, or the only label if there is just one."""
        texts = [row.text for row in self.rows]
        labels = [row.toxic for row in self.rows]
        return TextCnn(config).fit(texts, labels, self.prior_odds)

    def cross_scores(
        self, config: CnnConfig = CnnConfig(), num_folds: int = 2
    ) -> pa.Table:
        """Return the out-of-fold `cross_score` for each `digest`. Duplicate texts share a fold to avoid leakage.

        Each fold's model trains for the same number of epochs as the model fitted on the full sample.
        """
        config = replace(config, steps=config.steps * (num_folds - 1) // num_folds)

        def score_fold(fold: int) -> list[dict]:
            model = replace(
                self, rows=[row for row in self.rows if row.digest % num_folds != fold]
            ).fit(config)
            held_out = {
                row.digest: row.text
                for row in self.rows
                if row.digest % num_folds == fold
            }
            scores = [
                score
                for texts in batched(held_out.values(), 64)
                for score in model.probabilities(texts)
            ]
            return [
                {"digest": digest, "cross_score": score}
                for digest, score in zip(held_out, scores)
            ]

        return pa.Table.from_pylist(
            [row for fold in range(num_folds) for row in score_fold(fold)],
            _CROSS_SCORES_SCHEMA,
        )


def draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 4000,
    max_characters: int = 32_000_000,
) -> TrainingSample:
    """Collect a bounded, deterministic sample of labelled documents, without truncating them.

    Args:
        max_rows_per_label: Maximum number of rows for each class (toxic and non-toxic).
        max_characters: Total character budget. Each class is limited to half of it.
    """
    labels = _clean_labels(labels)
    label_counts = dict(labels.groupBy("toxic").count().collect())
    sampled_labels_df = union_all(
        bounded_sample(labels.filter(F.col("toxic") == y), "doc_id", max_rows_per_label)
        for y in (0, 1)
    )
    label_window = (
        Window.partitionBy("toxic")
        .orderBy(F.xxhash64("doc_id"), "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = (
        documents.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .filter(F.length("text") <= max_characters // 2)
        .distinct()
        .withColumn("characters", F.sum(F.length("text")).over(label_window))
        .withColumn("place", F.row_number().over(label_window))
        .filter(
            (F.col("place") <= max_rows_per_label)
            & (F.col("characters") <= max_characters // 2)
        )
        .withColumn("digest", _digest())
        .collect()
    )
    return TrainingSample(
        sorted(rows, key=lambda row: (row.toxic, row.place)),
        label_counts.get(1, 1) / label_counts.get(0, 1),
    )


def build_score_column(spark: SparkSession, model: TextCnn) -> Column:
    """Build a column that scores `text` from 0 to 1. Texts with no words, including nulls, all get the same score."""
    model_broadcast = broadcast_model(spark, model)
    return apply_text_udf(
        lambda texts: pa.array(model_broadcast.value.probabilities(texts)), "double"
    )


def calibrate(
    documents: DataFrame,
    labels: DataFrame,
    score: Column,
    cross_scores: pa.Table,
    min_examples: int = 10,
) -> DataFrame:
    """Return the `threshold` that maximises `f1` over all labelled documents for each `lang`, including null.

    Training texts use their out-of-fold scores. The threshold is the midpoint between adjacent scores and
    must have precision above 0.5. Languages with no such threshold, or with fewer than `min_examples`
    rows in either class, are omitted and fall back to the default threshold.
    """
    spark = documents.sparkSession
    labels = _clean_labels(labels)
    with Scratch(spark) as scratch:
        candidates_df = BlockedBloomFilter(labels, "doc_id", scratch).possible_hits(
            documents, F.col("doc_id")
        )
        scored_df = (
            candidates_df.select(
                "doc_id", "lang", _digest().alias("digest"), score.alias("score")
            )
            .join(F.broadcast(spark.createDataFrame(cross_scores)), "digest", "left")
            .select("doc_id", "lang", F.coalesce("cross_score", "score").alias("score"))
        )
        thresholds_df = find_best_thresholds(
            lookup_join(scored_df, labels, ["doc_id"], "inner"), min_examples
        )
        return Scratch(spark).keep(thresholds_df.coalesce(1))


def find_best_thresholds(scored_df: DataFrame, min_examples: int) -> DataFrame:
    """Compute the thresholds for `calibrate` by aggregating (`lang`, `score`, `toxic`) rows into score histograms."""
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histograms_df = scored_df.groupBy("lang", score_bin).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("rows")
    )
    lang_window = Window.partitionBy("lang")
    descending_window = lang_window.orderBy(F.desc("step"))
    total_toxic = F.sum("toxic").over(lang_window)
    total_rows = F.sum("rows").over(lang_window)
    true_positives = F.sum("toxic").over(descending_window)
    predicted_positives = F.sum("rows").over(descending_window)
    candidates_df = histograms_df.select(
        "lang",
        (
            (F.col("step") + F.lead("step", 1, -1).over(descending_window) + 1)
            / (2 * _THRESHOLD_STEPS)
        ).alias("threshold"),
        (2 * true_positives / (predicted_positives + total_toxic)).alias("f1"),
        (
            (2 * true_positives > predicted_positives)
            & (F.least(total_toxic, total_rows - total_toxic) >= min_examples)
        ).alias("is_sound"),
    )
    best = F.max(F.struct("f1", "threshold")).alias("best")
    return (
        candidates_df.filter("is_sound")
        .groupBy("lang")
        .agg(best)
        .select("lang", "best.*")
    )


def apply_thresholds(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the `threshold` for each row's `lang`, and a `rejected` flag that is true when `score` >= `threshold`."""
    calibration_col = unique_column_name(scored_df, "_calibration")
    threshold = F.coalesce(
        F.col(calibration_col)["threshold"], F.lit(DEFAULT_THRESHOLD)
    )
    joined_df = with_lookup_match(
        scored_df, {"lang": F.col("lang")}, thresholds_df, calibration_col
    )
    return joined_df.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    ).drop(calibration_col)


def classify_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train and calibrate on the labels, then add `score`, `threshold` and `rejected` to every row.

    Duplicate rows get identical results. They are deduplicated for training, but not for calibration.
    """
    sample = draw_sample(documents, labels)
    cross_scores = sample.cross_scores()
    score = build_score_column(documents.sparkSession, sample.fit())
    return apply_thresholds(
        documents.withColumn("score", score),
        calibrate(documents, labels, score, cross_scores),
    )


def _digest() -> Column:
    return F.xxhash64(whole_text())


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
