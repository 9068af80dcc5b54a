"""Bin-pack document chunks into as few training sequences as possible (based on Ding et al., ICML 2024).

Best-fit packing is sequential, so it runs on bounded-size groups arranged in a tree. Each group packs its
items and finalizes the bins that are nearly full. Underfilled bins are passed to the parent group as single
items and repacked. Only ids and lengths are shuffled in these rounds.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import unique_column_name
from pulselake.operators.merge import top_n_per_key
from pulselake.storage.scratch import Scratch


def pack(
    chunks: DataFrame,
    capacity: int = 4096,
    fill_threshold: float = 0.99,
    group_size: int = 50_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` based on its `length`. Sequences have no gaps.

    Every row is placed independently, including duplicates, and groups are assigned by hash to avoid
    skew on any key or length. Placement among rows of equal length is arbitrary, but fixed
    once this function returns. Rows whose length is null, negative or greater than `capacity` get nulls.

    Args:
        fill_threshold: Fraction of the capacity at which a bin is finalized.
        group_size: Approximate maximum number of items packed by one task.
        fan_in: Maximum number of groups per parent. Rounds always continue up to the root.
    """
    scratch = Scratch(chunks.sparkSession)
    item_col = unique_column_name(chunks, "_item")
    placement_col = unique_column_name(chunks, "_place")
    # Generated row ids are only stable once materialized.
    chunks_with_ids = scratch.keep(
        chunks.withColumn(item_col, F.monotonically_increasing_id())
    )
    items = chunks_with_ids.select(
        F.col(item_col).alias("item"), F.col("length").cast("long").alias("size")
    )
    items = items.filter(F.col("size").between(0, capacity))

    rounds = []
    num_groups = _next_power_of_two(items.count() / group_size)
    while True:
        rounds.append(scratch.keep(_best_fit_round(items, num_groups, capacity)))
        if num_groups == 1:
            break
        items = _select_emptiest_bins(
            rounds[-1],
            num_groups,
            fill_threshold * capacity,
            max(group_size // fan_in, fan_in),
        )
        num_groups = min(_next_power_of_two(num_groups / fan_in), num_groups // 2)

    placements = reduce(_compose_placements, reversed(rounds)).select(
        F.col("item").alias(item_col), F.struct("bin", "offset").alias(placement_col)
    )
    joined = chunks_with_ids.join(placements, item_col, "left")
    return joined.withColumns(
        {
            "sequence_id": F.col(placement_col)["bin"],
            "offset": F.col(placement_col)["offset"],
        }
    ).drop(item_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and its chunks' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(F.sum("length").alias("length"), parts).select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin, identified by the index of the bin's first item, and its offset in that bin.
    """
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = [], []
    for index, size in enumerate(sizes):
        free_space, bin_id = capacity, index
        if (position := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[position]
            bin_id = bins_by_free_space[free_spaces[position]].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[position]
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets


def _best_fit_round(items: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Run one packing round, returning each `item` with its `bin`, its `offset` and the bin's `load`.

    A bin reuses the id of one of its items, and the low bits of an id's hash determine its group.
    Using fewer bits in the next round therefore merges whole groups.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        loads = np.bincount(bins, sizes).astype(np.int64)
        return pa.table(
            {"item": ids, "bin": ids[bins], "offset": offsets, "load": loads[bins]}
        )

    grouped = items.withColumn("group", _hash_group(num_groups)).groupBy("group")
    return grouped.applyInArrow(
        pack_group, "item BIGINT, bin BIGINT, offset BIGINT, load BIGINT"
    )


def _select_emptiest_bins(
    placements: DataFrame, num_groups: int, load_threshold: float, max_bins: int
) -> DataFrame:
    """Return each group's `max_bins` emptiest bins with a load below `load_threshold`, as items for the next round.

    Best fit leaves at most one half-empty bin per group, and every merge needs such a bin. A parent can therefore
    save at most one bin per child, and any of those merges also works when the other bin is emptier.
    """
    underfilled = placements.filter(
        (F.col("item") == F.col("bin")) & (F.col("load") < load_threshold)
    )
    return top_n_per_key(
        underfilled, [_hash_group(num_groups)], ["load", "item"], max_bins
    ).selectExpr("item", "load AS size")


def _hash_group(num_groups: int) -> Column:
    return F.xxhash64("item").bitwiseAND(num_groups - 1)


def _compose_placements(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of an earlier round's items from the later placements of their bins."""
    bin_placements = later.selectExpr(
        "item AS bin", "bin AS outer_bin", "offset AS shift"
    )
    return earlier.join(bin_placements, "bin", "left").selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + zeroifnull(shift) AS offset",
    )


def _next_power_of_two(minimum: float) -> int:
    return 2 ** (max(int(np.ceil(minimum)), 1) - 1).bit_length()
