"""Triplet mining for contrastive training: an anchor, a positive, and hard negatives scoring just below the positive.

The score window's upper bound excludes likely mislabelled positives, and its lower bound excludes easy
negatives. Both searches are exact and use the threshold algorithm. Anchors and candidates are partitioned into
blocks, and each task searches one candidate block for one anchor block, so nothing is broadcast and label skew
is tolerated. The search for positives only compares blocks with the same label.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pulselake.llm.integer_vectors import (
    ranking_order,
    clamp_score,
    checked_score,
    quantise,
    filter_valid_vectors,
    max_dimension,
)
from pulselake.llm.threshold_search import SortedLists, ScoreWindow
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import top_n_per_key
from pulselake.storage.scratch import Scratch

_HIT_TYPE = pa.struct(
    dict.fromkeys(("anchor", "window", "vec_id", "score", "excess"), pa.int64())
)


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of same-label rows to pair with each anchor.
        negatives: Number of different-label rows to select for each anchor-positive pair.
        lowest_percent: Minimum score of a negative, as a percentage of the positive's score (inclusive).
        highest_percent: Maximum score of a negative, as a percentage of the positive's score (inclusive).
        scale: Quantisation scale. Each component x becomes floor(scale * x).
        rows_per_block: Approximate number of candidates per task. Does not affect results.
        anchors_per_block: Approximate number of anchors per task. Does not affect results.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256
    rows_per_block: int = 16_384
    anchors_per_block: int = 4096

    def window(self, positive_score: int) -> ScoreWindow:
        """Return the score window for a positive's negatives. It is empty if `positive_score` is below zero."""
        lower = self.lowest_percent * positive_score
        upper = self.highest_percent * positive_score
        return ScoreWindow(self.negatives, -(-lower // 100), upper // 100)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return one row per `anchor_id`, `positive_id` and `negative_id`, with both scores and the negative's 1-based `rank`.

    Both DataFrames must have `vec_id`, `embedding` and `label`; other columns are ignored. Scores are integer inner
    products with the anchor, ranked in descending order with ties broken by the smaller id. Shorter vectors are
    zero-padded.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded. A row with the anchor's
    own id is never its positive. Duplicate rows are retained, both as anchors and as candidates. Pairs without
    negatives produce no rows, and neither does empty input. The job fails if a positive's score overflows 64 bits.
    """
    scratch = Scratch(vectors.sparkSession)
    candidates, anchors = (
        filter_valid_vectors(df.filter(F.isnotnull("label")), "label")
        for df in (vectors, anchors)
    )
    # The generated row ids are non-deterministic, so materialise them before use.
    anchors = scratch.keep(anchors.withColumn("row", F.monotonically_increasing_id()))
    candidates = scratch.keep(
        candidates.withColumn("row", F.monotonically_increasing_id())
    )
    labels_df = anchors.selectExpr("label", "true AS asks").union(
        candidates.selectExpr("label", "false")
    )
    count_aggs = [
        F.count_if("asks").alias("anchors"),
        F.count_if(~F.col("asks")).alias("candidates"),
    ]

    label_counts_df = (
        labels_df.groupBy("label")
        .agg(*count_aggs)
        .filter("anchors > 0 AND candidates > 0")
    )
    inputs_with_counts = (
        lookup_join(df, label_counts_df, ["label"], "inner")
        for df in (anchors, candidates)
    )
    hits_df = _search_blocks(
        *inputs_with_counts,
        config,
        same_label=True,
        windows_of=lambda _: [ScoreWindow(config.positives)],
    )
    pairs_df = top_n_per_key(
        hits_df, ["anchor"], ranking_order(), config.positives
    ).filter("excess >= 0")
    positive_cols = [
        F.expr("place - 1 AS window"),
        F.expr("vec_id AS positive_id"),
        checked_score().alias("positive_score"),
    ]
    pairs_df = scratch.keep(pairs_df.select("anchor", *positive_cols))

    positive_scores = F.sort_array(F.collect_list("positive_score"), asc=False).alias(
        "positive_scores"
    )
    paired_anchors_df = anchors.join(
        pairs_df.groupBy(F.expr("anchor AS row")).agg(positive_scores), "row"
    )
    total_counts = {
        name: F.lit(count)
        for name, count in labels_df.agg(*count_aggs).first().asDict().items()
    }
    hits_df = _search_blocks(
        paired_anchors_df.withColumns(total_counts),
        candidates.withColumns(total_counts),
        config,
        same_label=False,
        windows_of=lambda anchor: [*map(config.window, anchor["positive_scores"])],
    )
    negatives_df = top_n_per_key(
        hits_df, ["anchor", "window"], ranking_order(), config.negatives
    )
    pairs_with_ids_df = pairs_df.join(
        anchors.selectExpr("row AS anchor", "vec_id AS anchor_id"), "anchor"
    )
    return negatives_df.join(pairs_with_ids_df, ["anchor", "window"]).select(
        "anchor_id",
        "positive_id",
        F.col("place").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        checked_score().alias("negative_score"),
    )


def _search_blocks(
    anchors: DataFrame,
    candidates: DataFrame,
    config: MiningConfig,
    same_label: bool,
    windows_of: Callable[[dict], list[ScoreWindow]],
) -> DataFrame:
    """Return each candidate block's top hits per anchor and score window.

    Both inputs must have `anchors` and `candidates` columns holding the row counts of the two sides being compared.
    """

    def generate_hits(
        anchor_table: pa.Table, candidate_table: pa.Table
    ) -> Iterator[tuple]:
        dimension = max_dimension(
            anchor_table["embedding"], candidate_table["embedding"]
        )
        index = SortedLists(
            candidate_table["vec_id"].to_numpy(),
            quantise(candidate_table["embedding"], config.scale, dimension),
        )
        vectors = quantise(anchor_table["embedding"], config.scale, dimension)
        for anchor, label, vector in zip(
            anchor_table.drop_columns("embedding").to_pylist(),
            anchor_table["label"],
            vectors,
        ):
            label_mask = np.asarray(pc.equal(candidate_table["label"], label))
            windows = windows_of(anchor)
            index.fill(
                vector,
                (
                    label_mask & (index.ids != anchor["vec_id"])
                    if same_label
                    else ~label_mask
                ),
                windows,
            )
            for window_id, window in enumerate(windows):
                yield from (
                    (anchor["row"], window_id, vec_id, *clamp_score(score))
                    for score, vec_id in window.best
                )

    def search_block_pair(
        anchor_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(
                (
                    [*generate_hits(anchor_table, candidate_table)]
                    if len(anchor_table) and len(candidate_table)
                    else []
                ),
                _HIT_TYPE,
            )
        )

    def count_blocks(count_col: str, block_size: int) -> Column:
        return F.greatest(F.ceil(F.col(count_col) / block_size), F.lit(1))

    block_counts = {
        "anchor_block": count_blocks("anchors", config.anchors_per_block),
        "block": count_blocks("candidates", config.rows_per_block),
    }

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        df = df.toDF(*df.columns).withColumn(
            block_col, F.pmod(F.xxhash64("row"), block_counts[block_col])
        )
        df = df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), block_counts[other_block_col] - 1)),
        ).drop("anchors", "candidates")
        return df.groupBy(*block_counts, *["label"] * same_label)

    block_pairs = group_by_block_pair(anchors, "anchor_block", "block").cogroup(
        group_by_block_pair(candidates, "block", "anchor_block")
    )
    return block_pairs.applyInArrow(
        search_block_pair, ", ".join(f"{field.name} BIGINT" for field in _HIT_TYPE)
    )
