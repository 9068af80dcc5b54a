"""Exact verification of MinHash bucket members using their full shingle sets.

Stars (see `near_stars`) resolve most of a cluster of any size with a few comparisons per node. Nodes that share
a bucket but are not yet known to be connected are then compared exactly, in blocks of bounded size.
"""

from itertools import count
from math import inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.minhash import SimilarityConfig, shingles
from pulselake.llm.near_stars import (
    build_stars,
    contract_stars,
    find_candidate_neighbours,
)
from pulselake.operators.lookup import lookup_join
from pulselake.storage.scratch import Scratch

# When sizing blocks, each text counts as at least this many shingles, which bounds the number of texts per task.
_LEAST_WEIGHT = 100
# Comparing this many pairs per text in the corpus is cheaper than computing the MinHash signatures.
_PAIRS_PER_TEXT = 32
_CELLS_PER_MATRIX = 2**22
_TILES_PER_TASK, _SMALLEST_TILE = 2, 16


def find_verified_edges(
    members: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    texts: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (`one`, `other`) that give the same connected components as all similar pairs in each bucket.

    `contents` provides the `size`, `halves` and `text` of every `node` in `members`. Stars are contracted until
    the number of pending pairs is proportional to the corpus size (`texts`), or an iteration fails to halve it.
    """
    stars = initial_stars = scratch.keep(build_stars(members, contents, similarity))
    prev_num_pending = inf
    for seed in count():
        blocks = scratch.keep(_assign_blocks(stars, similarity))
        pairs = scratch.keep(_find_candidate_block_pairs(members, blocks, scratch))
        num_pending = pairs.selectExpr(
            "zeroifnull(sum(one.nodes * other.nodes / if(one = other, 2, 1)))"
        ).first()[0]
        if not _PAIRS_PER_TEXT * texts < num_pending <= prev_num_pending / 2:
            break
        pending_nodes = blocks.join(
            pairs.selectExpr("explode(array(one, other)) AS block").distinct(), "block"
        )
        neighbours = find_candidate_neighbours(
            pending_nodes, members, stars, contents, seed
        )
        stars = scratch.keep(
            contract_stars(stars, neighbours, contents, similarity, scratch)
        )
        prev_num_pending = num_pending
    num_tiles = _TILES_PER_TASK * int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    inter_star_edges = _links_between_stars(
        pairs,
        blocks,
        contents,
        similarity,
        max(sqrt(num_pending / num_tiles), _SMALLEST_TILE),
    )
    star_edges = (
        initial_stars if stars is initial_stars else initial_stars.unionByName(stars)
    ).filter("node <> star")
    return scratch.keep(
        inter_star_edges.unionByName(
            star_edges.selectExpr("node AS one", "star AS other")
        )
    )


def _assign_blocks(stars: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each anchor's nodes into blocks of bounded size, separating linked from unlinked nodes."""
    num_blocks = F.ceil(
        F.sum(F.greatest("size", F.lit(_LEAST_WEIGHT))) / similarity.shingles_per_block
    )
    totals = stars.groupBy("anchor", "linked").agg(
        num_blocks.alias("parts"), (F.count("*") / num_blocks).alias("nodes")
    )
    block = F.struct(
        "linked", "anchor", F.pmod(F.xxhash64("node"), "parts").alias("part"), "nodes"
    )
    return lookup_join(stars, totals, ["anchor", "linked"], "inner").select(
        "node", "star", block.alias("block")
    )


def _find_candidate_block_pairs(
    members: DataFrame, blocks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return block pairs (`one`, `other`) that share a bucket, unless all their nodes are linked to the same anchor.

    Blocks of a bucket's largest star appear on only one side of the join, so they are never paired with each other.
    """
    bucket_blocks = scratch.keep(
        members.join(blocks, "node").select("key", "block").distinct()
    )
    largest_stars = (
        bucket_blocks.filter("block.linked")
        .groupBy("key")
        .agg(F.mode("block.anchor", True).alias("largest"))
    )
    remaining = lookup_join(bucket_blocks, largest_stars, ["key"]).filter(
        "NOT block.linked OR block.anchor <> largest"
    )
    return (
        lookup_join(
            remaining,
            bucket_blocks.selectExpr("key", "block AS other"),
            ["key"],
            "inner",
        )
        .filter("NOT (block.linked AND other.linked AND block.anchor = other.anchor)")
        .selectExpr("least(block, other) AS one", "greatest(block, other) AS other")
        .distinct()
    )


def _links_between_stars(
    pairs: DataFrame,
    blocks: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    tile: float,
) -> DataFrame:
    """Return enough verified edges (`one`, `other`) to connect all matching stars in each block pair.

    Each pair is split into tiles of about `tile` texts per side, so even a single large pair is spread over all tasks.
    """

    def compare_tile(rows: pa.Table) -> pa.Table:
        stars, first_indices = np.unique(rows["star"].to_numpy(), return_index=True)
        labels = _merge_stars(rows, similarity)[first_indices]
        return pa.table({"one": stars, "other": labels}).filter(stars != labels)

    sides = pairs.select(
        "one", "other", F.posexplode(F.array("one", "other")).alias("side", "block")
    )
    rows, tile_keys = sides.join(blocks.join(contents, "node"), "block"), [
        "one",
        "other",
        "one_cut",
        "other_cut",
    ]
    for side, name in enumerate(("one", "other")):
        num_splits = F.ceil(F.col(name)["nodes"] / tile)
        node_split = F.when(
            F.col("side") == side, F.array(F.pmod(F.hash("node"), num_splits))
        )
        rows = rows.withColumn(
            f"{name}_cut",
            F.explode(node_split.otherwise(F.sequence(F.lit(0), num_splits - 1))),
        )
    rows = rows.filter(
        "one <> other OR one_cut < other_cut OR one_cut = other_cut AND side = 0"
    )
    return (
        rows.select(*tile_keys, "side", "star", "text")
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, "one BIGINT, other BIGINT")
    )


def _merge_stars(rows: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return each row's smallest connected star id, matching across the two sides or within the only side present."""
    sides = rows["side"].to_numpy()
    labels = rows["star"].to_numpy().copy()
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == sides.max())
    sizes, overlaps = _compute_overlap_sizes(
        rows["text"].to_pylist(), left, right, similarity.shingle_words
    )
    is_match = similarity.is_reached(
        sizes[left, None], sizes[right], sizes[left, None] + sizes[right] - 2 * overlaps
    )
    for index in np.flatnonzero(is_match.any(axis=1)):
        if (
            len(
                matched_labels := np.unique(
                    labels[np.append(right[is_match[index]], left[index])]
                )
            )
            > 1
        ):
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
    return labels


def _compute_overlap_sizes(
    texts: list[str], left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and the intersection size of every (`left`, `right`) pair.

    Each text is encoded as a binary vector over the shared shingles, so intersection sizes are matrix products.
    """
    vocab = {}
    id_sets = [
        np.array(
            [vocab.setdefault(shingle, len(vocab)) for shingle in shingles(text, width)]
        )
        for text in texts
    ]
    sizes = np.array([*map(len, id_sets)])
    ids = np.concatenate(id_sets)
    is_shared = np.bincount(ids) > 1
    rows = np.repeat(np.arange(len(id_sets)), sizes)[is_shared[ids]]
    columns = is_shared.cumsum()[ids[is_shared[ids]]] - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_size = _CELLS_PER_MATRIX // len(texts)
    for chunk_index in np.unique(columns // chunk_size):
        in_chunk = columns // chunk_size == chunk_index
        matrix = np.zeros((len(texts), min(chunk_size, is_shared.sum())), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] % chunk_size] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return sizes, overlaps
