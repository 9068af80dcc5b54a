"""Star clustering, which resolves most of each near-duplicate cluster with a few exact comparisons per text.

A star is a set of nodes connected by verified edges. Each node is first compared with one anchor, the most
representative node in its buckets, which is enough for copies of a single text. Pages generated from a template
have no such centre: each is similar to only a few others. Their buckets still contain many stars, so their nodes
are also compared with their most likely neighbours, and connected stars are contracted.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import apply_text_udf
from pulselake.llm.minhash import SimilarityConfig, shingles
from pulselake.operators.components import find_connected_components
from pulselake.operators.lookup import lookup_join
from pulselake.operators.merge import top_n_per_key
from pulselake.storage.scratch import Scratch

# This does not affect recall: stars that remain unmerged after the last round are still compared exhaustively.
_NEIGHBOURS_PER_ROUND = 4


def build_stars(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's `anchor`, whether they match (`linked`), and its `star`: the anchor if so, else the node."""
    anchor_pairs = members.groupBy("node").agg(
        F.max_by("leader", "rank").alias("anchor")
    )
    verified = _verify_pairs(anchor_pairs, contents, similarity)
    return verified.selectExpr(
        "node", "size", "anchor", "linked", "if(linked, anchor, node) AS star"
    )


def contract_stars(
    stars: DataFrame,
    neighbours: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Merge stars connected by verified `neighbours` pairs and return the same nodes with updated assignments."""
    edges = scratch.keep(
        _verify_pairs(neighbours, contents, similarity)
        .filter("linked")
        .select("star", "other_star")
    )
    endpoints = edges.selectExpr(
        "explode(array(star, other_star)) AS member", "other_star AS tie"
    )
    joined = lookup_join(
        stars,
        find_connected_components(endpoints, scratch).withColumnRenamed(
            "member", "star"
        ),
        ["star"],
    )
    relabel_exprs = [
        "coalesce(group, anchor) AS anchor",
        "coalesce(group, star) AS star",
    ]
    return joined.selectExpr(
        "node", "size", "linked OR group IS NOT NULL AS linked", *relabel_exprs
    )


def find_candidate_neighbours(
    pending_nodes: DataFrame,
    members: DataFrame,
    stars: DataFrame,
    contents: DataFrame,
    seed: int,
) -> DataFrame:
    """Sample one member per bucket and pair each node with the samples from other stars sharing the most half keys."""
    samples = members.groupBy("key").agg(
        F.min_by("node", F.xxhash64("key", "node", F.lit(seed))).alias("anchor")
    )
    candidates = (
        lookup_join(pending_nodes.join(members, "node"), samples, ["key"])
        .select("node", "star", "anchor")
        .distinct()
    )
    half_keys = contents.select("node", "halves")
    anchors = stars.join(half_keys, "node").selectExpr(
        "node AS anchor", "star AS other_star", "halves AS other_halves"
    )
    pairs = (
        lookup_join(candidates, anchors, ["anchor"])
        .filter("star <> other_star")
        .join(half_keys, "node")
    )
    pairs = pairs.selectExpr(
        "* EXCEPT (halves, other_halves)",
        "size(array_intersect(halves, other_halves)) AS alike",
    )
    return top_n_per_key(
        pairs, ["node"], [F.desc("alike"), F.asc("anchor")], _NEIGHBOURS_PER_ROUND
    )


def _verify_pairs(
    pairs: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each (`node`, `anchor`) pair, add the node's `size` and whether their full shingle sets match (`linked`)."""

    def verify_batch(texts: list[str], anchor_texts: list[str]) -> pa.Array:
        shingle_sets = {
            text: shingles(text, similarity.shingle_words)
            for text in {*texts, *anchor_texts}
        }
        set_pairs = [
            (shingle_sets[text], shingle_sets[anchor_text])
            for text, anchor_text in zip(texts, anchor_texts)
        ]
        return pa.array(
            [
                similarity.is_reached(len(left), len(right), len(left ^ right))
                for left, right in set_pairs
            ]
        )

    anchors = contents.selectExpr("node AS anchor", "text AS anchor_text")
    text_pairs = lookup_join(pairs.join(contents, "node"), anchors, ["anchor"], "inner")
    return text_pairs.withColumn(
        "linked", apply_text_udf(verify_batch, "boolean", ["text", "anchor_text"])
    )
