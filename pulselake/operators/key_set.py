"""Look up a batch's keys in a large table without scanning all of the table's keys."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from pulselake.functions.schemas import column_list
from pulselake.operators.lookup import filter_by_keys

MAX_IN_LIST_SIZE = 2000
# Bloom filter size limits, in 64-bit words. The false positive rate is at most 1% for up to ten million keys.
_FEWEST_WORDS, _MOST_WORDS = 2**16, 2**21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class KeySet:
    """The non-null keys of a batch, used to filter stored rows.

    Only literals can be pushed down to a Parquet scan. For up to `max_in_list_size` rows, the first key column
    becomes an IN list, and the scan skips row groups by their Bloom filters and pages by their statistics.
    A larger batch would hit most row groups anyway, so it pushes down only its min/max range. A broadcast
    Bloom filter then runs before the join, so the stored keys are read but not shuffled. The result is the same.
    Only the Bloom filter passes through the driver, at a few bytes per key.
    """

    def __init__(
        self,
        batch: DataFrame,
        key: Sequence[str],
        max_in_list_size: int = MAX_IN_LIST_SIZE,
    ):
        self.batch = batch
        self._key = list(key)
        self._most_listed = max_in_list_size
        self._values = batch.select(key[0]).dropna()
        self._has_literals = isinstance(
            self._values.schema[0].dataType, (IntegralType, StringType)
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        df = df.filter(self._predicate)
        if self._listed is None:
            return filter_by_keys(
                self._sieved(df, "semi"), self.batch.hint("merge"), self._key
            )
        return df if len(self._key) == 1 else filter_by_keys(df, self.batch, self._key)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` without a shuffle into rows that may match a batch key (even a null one) and all other rows."""
        if self._listed is None:
            return self._sieved(df, "semi"), self._sieved(df, "anti")
        may_match = F.isnull(self._key[0]) | self._predicate
        # Avoid pushing down NOT IN: Parquet's filter nests one level per value and could skip nothing anyway.
        return df.filter(may_match), df.filter(
            F.isnull(F.nullif(may_match, F.lit(False)))
        )

    def _sieved(self, df: DataFrame, how: str) -> DataFrame:
        """Apply a blocked Bloom filter, in which each key sets a few bits in one word.

        'semi' returns all matching rows plus any false positives, and 'anti' returns the rest.
        """
        digest = f"xxhash64(concat_ws('', {column_list(self._key)}))"
        word_index = f"pmod({digest}, {min(max(self._extent[0] // _KEYS_PER_WORD, _FEWEST_WORDS), _MOST_WORDS)})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({digest}, {58 - 6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
        bloom_filter = self.batch.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
        return df.join(
            F.broadcast(bloom_filter),
            F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"),
            how,
        )

    @cached_property
    def _listed(self) -> list | None:
        if not self._has_literals:
            return None
        values = [
            value for (value,) in self._values.limit(self._most_listed + 1).collect()
        ]
        return (
            sorted(set(values))
            if len(values) <= self._most_listed and _is_round_trip_safe(values)
            else None
        )

    @cached_property
    def _extent(self) -> tuple[int, list]:
        """The number of values, and their min and max if those can be used as literals."""
        min_max = (
            [F.min(self._key[0]), F.max(self._key[0])] if self._has_literals else []
        )
        count, *bounds = self._values.agg(F.count("*"), *min_max).collect()[0]
        return count, bounds if _is_round_trip_safe(bounds) else []

    @cached_property
    def _predicate(self) -> Column:
        if self._listed is not None:
            # Build the IN list as one SQL string so that it takes a single JVM call.
            in_list = ", ".join(map(_to_sql_literal, self._listed))
            return F.expr(f"`{self._key[0]}` IN ({in_list})" if in_list else "false")
        _, bounds = self._extent
        return F.col(self._key[0]).between(*bounds) if bounds else F.lit(True)


def _is_round_trip_safe(values: list) -> bool:
    """Return True if no value contains U+FFFD, which may indicate lossy decoding when collected to Python."""
    return not any("\N{REPLACEMENT CHARACTER}" in str(value) for value in values)


def _to_sql_literal(value: int | str) -> str:
    """Format `value` as a SQL literal that parses the same under any parser settings."""
    if isinstance(value, int):
        return str(value)
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w .:/-]*", value)
        else f"string(X'{value.encode().hex()}')"
    )
