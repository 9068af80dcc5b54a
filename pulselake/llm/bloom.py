"""A blocked Bloom filter built from column expressions (Putze, Sanders and Singler, WEA 2007).

Each key hashes to one 512-bit block and sets one bit in each of its eight words. The filter is built
by aggregating per block and probed with a single broadcast join, so non-matching rows can be
identified before any shuffle.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import unique_column_name
from pulselake.storage.scratch import Scratch

_WORDS_PER_BLOCK = 8


class BlockedBloomFilter:
    """A Bloom filter over one column's values. False positives are possible, but false negatives are not.

    Args:
        bits_per_key: Bits allocated per key. 16 gives a false positive rate of about 0.1%.
        max_bytes: Maximum size of the broadcast bit array. Past this limit, more keys only raise the false positive rate.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        scratch: Scratch,
        bits_per_key: int = 16,
        max_bytes: int = 2**26,
    ):
        target_blocks = rows.count() * bits_per_key // (64 * _WORDS_PER_BLOCK)
        max_blocks = max(max_bytes // (8 * _WORDS_PER_BLOCK), 1)
        self._block_mask = (
            2 ** min(target_blocks.bit_length(), max_blocks.bit_length() - 1) - 1
        )
        self._key_type = rows.schema[key].dataType
        probes_df = rows.select(self._probe(F.col(key)).alias("probe"))
        word_aggs = [
            F.bit_or(mask).alias(f"word{index}")
            for index, mask in enumerate(_bits(F.col("probe")))
        ]
        self._blocks = scratch.keep(
            probes_df.groupBy(F.col("probe.block").alias("block")).agg(*word_aggs)
        )

    def flag(self, rows: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add the boolean column `output_col`, which is false only if `key` is definitely not in the filter."""
        probe_col = unique_column_name(rows, "_probe")
        block_col = unique_column_name(rows, "_block")
        blocks_df = F.broadcast(self._blocks.select(F.struct("*").alias(block_col)))
        probed_df = rows.withColumn(probe_col, self._probe(key))
        probed_df = probed_df.join(
            blocks_df, F.col(probe_col)["block"] == F.col(block_col)["block"], "left"
        )
        bit_checks = [
            F.col(block_col)[f"word{index}"].bitwiseAND(mask) != 0
            for index, mask in enumerate(_bits(F.col(probe_col)))
        ]
        return probed_df.withColumn(
            output_col, reduce(operator.and_, bit_checks).eqNullSafe(True)
        ).drop(probe_col, block_col)

    def possible_hits(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose `key` may be in the filter."""
        flag_col = unique_column_name(rows, "_possible")
        return self.flag(rows, key, flag_col).filter(F.col(flag_col)).drop(flag_col)

    def _probe(self, key: Column) -> Column:
        key_hash = F.xxhash64(key.try_cast(self._key_type))
        return F.struct(
            key_hash.bitwiseAND(self._block_mask).alias("block"),
            F.xxhash64(key_hash).alias("pattern"),
        )


def _bits(probe: Column) -> list[Column]:
    """Return a single-bit mask for each word of a block, each selected by six bits of the probe's pattern."""
    positions = [
        F.shiftright(probe["pattern"], 6 * index).bitwiseAND(63)
        for index in range(_WORDS_PER_BLOCK)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in positions
    ]
