"""Deterministic samples of bounded size for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest `key` hashes, or all rows if there are fewer.

    The rows are pre-filtered by hash, so the final top-N task receives about twice `limit` rows
    regardless of the number of partitions.
    """
    scaled_hash = F.shiftrightunsigned(F.xxhash64(key), 1) / float(2**63)
    return (
        df.filter(scaled_hash <= (2 * limit + 50) / max(df.count(), 1))
        .orderBy(scaled_hash)
        .limit(limit)
    )
